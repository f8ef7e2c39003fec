-- The sales mart of the facts with a known product.
WITH sales AS (FROM fact_sales JOIN dim_product USING (product_id))
SELECT * FROM ${performance_of_sales}
