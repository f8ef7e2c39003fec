-- The raw rows whose id was never rejected.
SELECT * FROM raw_sales ANTI JOIN rejected_sales USING (transaction_id)
