-- The stored facts and the unseen raw sales that have all three keys.
SELECT *, false AS is_new FROM fact_sales
UNION ALL BY NAME
SELECT * EXCLUDE (age_group, gender, city, customer_segment, product_category, payment_method),
    true AS is_new
FROM raw_sales
JOIN dim_payment_method USING (payment_method)
ANTI JOIN fact_sales USING (transaction_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
