-- The weekday with most of each customer's transactions.
WITH votes AS (
    SELECT customer_id, dayname(${sale_day}) AS day_name, count(*) AS votes
    FROM fact_sales
    GROUP BY ALL
)
SELECT customer_id, day_name AS preferred_buying_day
FROM votes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY votes DESC, day_name NULLS LAST) = 1
