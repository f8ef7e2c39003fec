-- The sales mart of a relation named sales, which has the category of each sale.
SELECT ${sale_day} AS purchase_date, product_category,
    sum(purchase_amount)::DOUBLE AS total_amount, avg(purchase_amount) AS mean_amount,
    count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY 1, 2
