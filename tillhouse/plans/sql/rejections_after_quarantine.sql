-- The reject table after validation, without the time of rejection.
SELECT * EXCLUDE (rejected_at) FROM rejected_sales
UNION ALL
SELECT * FROM ${invalid_rows} ANTI JOIN rejected_sales USING (transaction_id)
