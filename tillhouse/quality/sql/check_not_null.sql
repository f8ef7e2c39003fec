-- The nulls of every raw and fact column.
WITH filled AS (
    SELECT 'raw_sales' AS table_name, (SELECT count(*) FROM raw_sales) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM raw_sales) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fact_sales) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count,
    name IN ('transaction_id', 'customer_id', 'product_id', 'payment_method', 'payment_method_id')
        AS is_required,
    NOT (is_required AND null_count > 0) AS passed
FROM filled
