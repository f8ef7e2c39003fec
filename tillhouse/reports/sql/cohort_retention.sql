-- Each cohort's buyers and revenue by month.
WITH facts AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_day FROM ${dated_facts}
), members AS (
    SELECT customer_id, date_trunc('month', first_day)::DATE AS cohort_month,
        count(*) FILTER (sale_date = first_day AND is_black_friday = 1) > 0 AS won_in_campaign
    FROM facts
    GROUP BY ALL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, won_in_campaign) AS cohort_size FROM members
)
SELECT cohort_month, won_in_campaign,
    date_diff('month', cohort_month, sale_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(purchase_amount), 0)::DOUBLE AS revenue
FROM facts JOIN sized USING (customer_id)
GROUP BY cohort_month, won_in_campaign, months_since, cohort_size
