-- Each payment method's part in each month's transactions and revenue.
WITH months AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, payment_method_id, payment_method,
        count(*) AS transactions, coalesce(sum(purchase_amount), 0) AS revenue
    FROM ${dated_facts} LEFT JOIN dim_payment_method USING (payment_method_id)
    GROUP BY ALL
)
SELECT * REPLACE (revenue::DOUBLE AS revenue),
    transactions / sum(transactions) OVER one_month AS transaction_share,
    revenue / nullif(sum(revenue) OVER one_month, 0) AS revenue_share
FROM months
WINDOW one_month AS (PARTITION BY sale_month)
