-- Each month's revenue as loaded, and with every fact replaced by its valid raw row.
WITH loaded AS (
    SELECT transaction_id, date_trunc('month', ${sale_day})::DATE AS month, purchase_amount AS amount
    FROM fact_sales
), corrected AS (
    SELECT transaction_id, date_trunc('month', ${sale_day})::DATE AS month, purchase_amount AS amount
    FROM raw_sales SEMI JOIN fact_sales USING (transaction_id)
    WHERE ${first_broken_rule} IS NULL
    EXCEPT FROM loaded
), versions AS (
    SELECT 'loaded' AS kind, * FROM loaded
    UNION ALL SELECT 'out', * FROM loaded SEMI JOIN corrected USING (transaction_id)
    UNION ALL SELECT 'kept', * FROM loaded ANTI JOIN corrected USING (transaction_id)
    UNION ALL SELECT 'in', * FROM corrected
)
SELECT month AS sale_month,
    coalesce(sum(amount) FILTER (kind = 'loaded'), 0)::DOUBLE AS loaded_revenue,
    count(*) FILTER (kind = 'out') AS corrected_out,
    count(*) FILTER (kind = 'in') AS corrected_in,
    coalesce(sum(amount) FILTER (kind IN ('kept', 'in')), 0)::DOUBLE AS restated_revenue
FROM versions
GROUP BY ALL
