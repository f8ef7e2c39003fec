-- The mean amount of each month's orders and of all orders.
SELECT strftime(sale_date, '%Y-%m') AS sale_month, sum(purchase_amount)::DOUBLE AS revenue,
    count(*) AS transactions, avg(purchase_amount) AS average_order_value
FROM ${dated_facts}
WHERE purchase_amount IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'ALL', coalesce(sum(purchase_amount), 0)::DOUBLE, count(purchase_amount), avg(purchase_amount)
FROM fact_sales
