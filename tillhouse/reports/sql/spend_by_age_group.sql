-- Age groups ranked by spend.
SELECT age_group, coalesce(sum(purchase_amount), 0)::DOUBLE AS total_spend,
    count(DISTINCT customer_id) AS customers, total_spend / customers AS spend_per_customer,
    rank() OVER (ORDER BY coalesce(sum(purchase_amount), 0) DESC) AS spend_rank
FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY age_group
