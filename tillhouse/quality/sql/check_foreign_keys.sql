-- The key values of facts and raw rows that have no dimension row.
WITH orphans(table_name, column_name, key_value) AS (
    SELECT 'fact_sales', 'customer_id', customer_id
    FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'fact_sales', 'product_id', product_id
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'fact_sales', 'payment_method_id', payment_method_id::VARCHAR
    FROM fact_sales ANTI JOIN dim_payment_method USING (payment_method_id)
    UNION ALL SELECT 'raw_sales', 'customer_id', customer_id
    FROM raw_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'raw_sales', 'product_id', product_id
    FROM raw_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'raw_sales', 'payment_method', payment_method
    FROM raw_sales ANTI JOIN dim_payment_method USING (payment_method)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
