-- The stored products and the unseen ones of the raw table.
SELECT *, false AS is_new FROM dim_product
UNION ALL
SELECT product_id, product_category, true
FROM raw_sales ANTI JOIN dim_product USING (product_id)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY transaction_id) = 1
