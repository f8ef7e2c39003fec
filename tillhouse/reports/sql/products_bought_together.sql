-- All pairs of every basket, counted by customer.
WITH purchases AS (
    SELECT DISTINCT customer_id, sale_date, product_id,
        count(DISTINCT customer_id) OVER (PARTITION BY product_id) AS buyers
    FROM ${dated_facts}
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(DISTINCT customer_id) AS customers,
    customers / a.buyers AS confidence_a, customers / b.buyers AS confidence_b
FROM purchases AS a JOIN purchases AS b USING (customer_id, sale_date)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, a.buyers, b.buyers
HAVING customers >= 3
