-- All but the smallest id of each set of equal charges.
SELECT transaction_id, min(transaction_id) OVER charge AS original_id, customer_id,
    purchase_amount, count(*) OVER charge AS copies
FROM fact_sales
WHERE purchase_date IS NOT NULL AND purchase_hour IS NOT NULL AND purchase_amount IS NOT NULL
WINDOW charge AS (PARTITION BY
    customer_id, product_id, payment_method_id, purchase_date, purchase_hour, purchase_amount)
QUALIFY transaction_id <> original_id
