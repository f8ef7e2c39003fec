-- The nine tables of a warehouse that started with raw sales and products.
WITH declared(table_name, layer, column_names, row_count) AS (
    SELECT 'raw_sales', 'raw', string_agg(column_name), (SELECT count(*) FROM raw_sales)
    FROM (DESCRIBE raw_sales)
    UNION ALL
    SELECT 'rejected_sales', 'raw', string_agg(column_name), 0 FROM (DESCRIBE rejected_sales)
    UNION ALL
    SELECT 'dim_customer', 'dds', string_agg(column_name), 0 FROM (DESCRIBE dim_customer)
    UNION ALL
    SELECT 'dim_product', 'dds', string_agg(column_name), (SELECT count(*) FROM dim_product)
    FROM (DESCRIBE dim_product)
    UNION ALL
    SELECT 'dim_payment_method', 'dds', string_agg(column_name), 0
    FROM (DESCRIBE dim_payment_method)
    UNION ALL
    SELECT 'fact_sales', 'dds', string_agg(column_name), 0 FROM (DESCRIBE fact_sales)
    UNION ALL
    SELECT 'sales_performance', 'mart', 'purchase_date,product_category,total_amount,'
        || 'mean_amount,transaction_count,unique_customers', 0
    UNION ALL
    SELECT 'customer_profile', 'mart',
        'customer_id,total_amount,total_items,preferred_category,preferred_buying_day', 0
    UNION ALL
    SELECT 'discount_analysis', 'mart',
        'discount_type,total_quantity,total_amount,transaction_count', 0
)
SELECT * FROM declared
