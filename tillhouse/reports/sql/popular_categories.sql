-- Categories ranked by transactions.
SELECT product_category, count(*) AS transactions, coalesce(sum(quantity), 0)::DOUBLE AS units,
    count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM fact_sales)
        AS customer_reach,
    rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM fact_sales LEFT JOIN dim_product USING (product_id)
GROUP BY product_category
