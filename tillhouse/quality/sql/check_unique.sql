-- The values that a key column holds more than once.
WITH key_values(table_name, column_name, key_value) AS (
    SELECT 'landed_sales', 'transaction_id', transaction_id FROM landed_sales
    UNION ALL SELECT 'landed_sales', 'delivery_id', delivery_id::VARCHAR FROM landed_sales
    UNION ALL SELECT 'raw_sales', 'transaction_id', transaction_id FROM raw_sales
    UNION ALL SELECT 'rejected_sales', 'transaction_id', transaction_id FROM rejected_sales
    UNION ALL SELECT 'fact_sales', 'transaction_id', transaction_id FROM fact_sales
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'dim_payment_method', 'payment_method', payment_method FROM dim_payment_method
    UNION ALL SELECT 'dim_payment_method', 'payment_method_id', payment_method_id::VARCHAR
    FROM dim_payment_method
)
SELECT *, count(*) AS row_count
FROM key_values
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
