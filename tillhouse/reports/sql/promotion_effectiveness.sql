-- Flagged sales against the others, per active day.
WITH kinds AS (
    SELECT (is_black_friday = 1) IS TRUE AS is_campaign, count(DISTINCT sale_date) AS active_days,
        count(*) AS transactions, coalesce(sum(purchase_amount), 0)::DOUBLE AS revenue,
        transactions / active_days AS transactions_per_day, revenue / active_days AS revenue_per_day
    FROM ${dated_facts}
    GROUP BY is_campaign
)
SELECT *, revenue_per_day / (SELECT nullif(revenue_per_day, 0) FROM kinds WHERE NOT is_campaign)
    AS revenue_lift
FROM kinds
