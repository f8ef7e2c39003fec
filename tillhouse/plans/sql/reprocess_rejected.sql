-- Rejected transactions whose last delivery is valid.
WITH latest AS (
    SELECT * FROM landed_sales
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY cycle_no DESC, delivery_id DESC) = 1
), reasons AS (
    SELECT transaction_id, rejection_reason AS old_reason FROM rejected_sales
)
SELECT latest.* EXCLUDE (delivery_id, cycle_no, source_kind, landed_at), delivery_id, old_reason,
    transaction_id IN (SELECT transaction_id FROM raw_sales) AS replaced_raw
FROM latest JOIN reasons USING (transaction_id)
WHERE ${first_broken_rule} IS NULL
