-- Days far from the median of that weekday's last four weeks, by ratio and beyond chance.
WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM ${dated_facts}
), days AS (
    SELECT sale_date, count(transaction_id) AS transactions
    FROM calendar LEFT JOIN ${dated_facts} USING (sale_date)
    GROUP BY ALL
), compared AS (
    SELECT days.sale_date, days.transactions, median(earlier.transactions) AS usual_transactions
    FROM (SELECT *, sale_date - unnest([7, 14, 21, 28]) AS earlier_date FROM days) days
    JOIN days earlier ON earlier.sale_date = earlier_date
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *,
    CASE WHEN transactions > usual_transactions THEN 'surge'
        WHEN transactions = 0 THEN 'no_sales' ELSE 'drop' END AS finding,
    ${on_campaign_day} AS is_campaign_day
FROM compared
WHERE transactions = 0 AND usual_transactions > 0
    OR abs(transactions - usual_transactions) > 3 * sqrt(usual_transactions)
    AND greatest(transactions, usual_transactions) > least(transactions, usual_transactions) * 1.4
