-- The days whose facts of known products grow when the raw table is validated and loaded.
WITH accepted AS (
    FROM raw_sales ANTI JOIN rejected_sales USING (transaction_id)
    WHERE ${first_broken_rule} IS NULL
), facts AS (
    SELECT purchase_date, product_id, product_id IN (SELECT product_id FROM dim_product) AS in_mart
    FROM fact_sales
    UNION ALL
    SELECT purchase_date, product_id, false
    FROM accepted ANTI JOIN fact_sales USING (transaction_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND payment_method IS NOT NULL
)
SELECT ${sale_day} AS sale_date, count(*) FILTER (in_mart) AS mart_transactions,
    count(*) AS fact_transactions
FROM facts
WHERE in_mart OR product_id IN (SELECT product_id FROM accepted)
GROUP BY ALL
HAVING mart_transactions <> fact_transactions
