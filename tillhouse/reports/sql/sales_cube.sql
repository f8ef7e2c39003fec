-- The measures for every subset of the four labels.
WITH labelled AS (
    SELECT *, date_trunc('month', ${sale_day})::DATE AS sale_month
    FROM fact_sales
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_payment_method USING (payment_method_id)
)
SELECT grouping(sale_month, product_category, customer_segment, payment_method)::INTEGER AS rolled_up,
    sale_month, product_category, customer_segment, payment_method,
    coalesce(sum(purchase_amount), 0)::DOUBLE AS revenue, count(*) AS transactions,
    count(DISTINCT customer_id) AS unique_customers
FROM labelled
GROUP BY CUBE (sale_month, product_category, customer_segment, payment_method)
HAVING transactions > 0
