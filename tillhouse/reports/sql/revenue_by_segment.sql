-- Segments ranked by revenue.
SELECT customer_segment, coalesce(sum(purchase_amount), 0)::DOUBLE AS revenue,
    count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    rank() OVER (ORDER BY coalesce(sum(purchase_amount), 0) DESC) AS revenue_rank
FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY customer_segment
