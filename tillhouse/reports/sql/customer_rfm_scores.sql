-- Scores from each customer's rank; the rank less one counts those who are strictly worse.
WITH customers AS (
    SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date) AS recency,
        count(DISTINCT sale_date) AS purchase_days, coalesce(sum(purchase_amount), 0) AS amount,
        count(*) OVER () AS everyone
    FROM ${dated_facts}
    GROUP BY customer_id
)
SELECT customer_id, recency::INTEGER AS recency_days, purchase_days, amount::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // everyone)::INTEGER AS spend_score
FROM customers
