-- Revenue by day with its change and totals.
WITH days AS (
    SELECT sale_date, coalesce(sum(purchase_amount), 0) AS amount FROM ${dated_facts} GROUP BY ALL
)
SELECT sale_date, amount::DOUBLE AS revenue,
    (amount - lag(amount) OVER (ORDER BY sale_date))::DOUBLE AS revenue_change,
    (SELECT sum(amount) FROM days AS other
        WHERE days.sale_date - other.sale_date BETWEEN 0 AND 6)::DOUBLE AS revenue_7d,
    (sum(amount) OVER (ORDER BY sale_date))::DOUBLE AS cumulative_revenue
FROM days
