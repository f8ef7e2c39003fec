-- Each category's revenue and share.
SELECT product_category, coalesce(sum(purchase_amount), 0)::DOUBLE AS revenue,
    revenue / (SELECT nullif(sum(purchase_amount), 0) FROM fact_sales) AS revenue_share,
    count(DISTINCT product_id) AS products_sold
FROM fact_sales LEFT JOIN dim_product USING (product_id)
GROUP BY product_category
