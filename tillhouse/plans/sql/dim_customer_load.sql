-- The stored customers and the unseen ones of the raw table.
SELECT *, false AS is_new FROM dim_customer
UNION ALL
SELECT customer_id, age_group, gender, city, customer_segment, true
FROM raw_sales ANTI JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id) = 1
