-- Every selling day joined with all visits of the 28 days that end with it.
WITH visits AS (
    SELECT DISTINCT customer_id, sale_date AS visit,
        min(sale_date) OVER (PARTITION BY customer_id) AS first_visit
    FROM ${dated_facts}
)
SELECT sale_date, count(*) FILTER (visit = sale_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (visit > sale_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d,
    count(*) FILTER (first_visit = sale_date) AS new_customers
FROM (SELECT DISTINCT visit AS sale_date FROM visits)
JOIN visits ON visit BETWEEN sale_date - 27 AND sale_date
GROUP BY ALL
