-- A full rebuild over old and new sales, marking the days that have a new one.
WITH old_and_new AS (
    SELECT *, false AS is_new FROM fact_sales
    UNION ALL BY NAME
    SELECT * EXCLUDE (product_category), true AS is_new
    FROM raw_sales
    ANTI JOIN fact_sales USING (transaction_id)
    ANTI JOIN rejected_sales USING (transaction_id)
    WHERE customer_id IS NOT NULL AND ${first_broken_rule} IS NULL
), sales AS (
    FROM old_and_new JOIN dim_product USING (product_id)
), days AS (
    SELECT ${sale_day} AS sale_date, bool_or(is_new) AS day_refreshed FROM sales GROUP BY ALL
)
SELECT * EXCLUDE (sale_date)
FROM ${performance_of_sales} JOIN days ON purchase_date IS NOT DISTINCT FROM sale_date
