-- The first ten products of each category by revenue.
WITH products AS (
    SELECT product_category, product_id, coalesce(sum(purchase_amount), 0) AS amount,
        count(*) AS transactions
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    GROUP BY ALL
)
SELECT product_category,
    (row_number() OVER (category ORDER BY amount DESC, product_id))::INTEGER AS place,
    product_id, amount::DOUBLE AS revenue, transactions,
    revenue / nullif(sum(amount) OVER category, 0) AS category_share
FROM products
WINDOW category AS (PARTITION BY product_category)
QUALIFY place <= 10
