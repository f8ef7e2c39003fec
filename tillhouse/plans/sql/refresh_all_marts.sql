-- The rows and revenue of each mart.
SELECT 'sales_performance' AS mart_name, count(*) AS row_count,
    coalesce(sum(total_amount::DECIMAL(38, 4)), 0)::DOUBLE AS total_amount
FROM ${mart_sales_performance}
UNION ALL
SELECT 'customer_profile', count(DISTINCT customer_id), coalesce(sum(purchase_amount), 0)::DOUBLE
FROM fact_sales
UNION ALL
SELECT 'discount_analysis', count(DISTINCT ${discount_class}),
    coalesce(sum(purchase_amount), 0)::DOUBLE
FROM fact_sales
