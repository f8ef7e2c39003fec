-- Deliveries per cycle and band of delay.
WITH delays AS (
    SELECT DISTINCT delivery_id, cycle_no, transaction_id, ${sale_day} AS sale_date,
        (landed_at AT TIME ZONE 'UTC')::DATE - sale_date AS delay
    FROM landed_sales
)
SELECT cycle_no,
    CASE WHEN delay > 30 THEN '31+' WHEN delay > 7 THEN '8-30' WHEN delay > 1 THEN '2-7'
        WHEN delay >= 0 THEN '0-1' WHEN delay < 0 THEN 'future' ELSE 'undated' END AS delay_band,
    count(*) AS deliveries, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT sale_date) AS days_touched, max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY ALL
