-- Sales by weekday and hour.
SELECT dayname(sale_date) AS day_name, purchase_hour, count(*) AS transactions,
    coalesce(sum(purchase_amount), 0)::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS unique_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY day_name) AS share_of_day
FROM ${dated_facts}
WHERE purchase_hour BETWEEN 0 AND 23
GROUP BY day_name, purchase_hour
