-- The category with most of each customer's transactions.
WITH votes AS (
    SELECT customer_id, product_category, count(dim_product.product_id) AS votes
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    GROUP BY ALL
)
SELECT customer_id, product_category AS preferred_category
FROM votes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY votes DESC, product_category NULLS LAST) = 1
