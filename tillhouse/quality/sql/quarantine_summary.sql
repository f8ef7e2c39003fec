-- The rejected sales by reason, with those that are facts and those that raw holds corrected.
WITH recoverable AS (
    SELECT transaction_id, purchase_amount AS corrected
    FROM raw_sales ANTI JOIN fact_sales USING (transaction_id)
    WHERE ${first_broken_rule} IS NULL
)
SELECT rejection_reason, count(*) AS rejected,
    count(*) FILTER (transaction_id IN (SELECT transaction_id FROM fact_sales)) AS loaded_before,
    count(corrected) AS recoverable,
    coalesce(sum(corrected), 0)::DOUBLE AS recoverable_revenue,
    max(rejected_at) AS last_rejected_at
FROM rejected_sales LEFT JOIN recoverable USING (transaction_id)
GROUP BY rejection_reason
