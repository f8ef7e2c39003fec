-- The first finding that applies to each transaction of the three tables.
SELECT transaction_id,
    CASE
        WHEN fact.transaction_id = rejected.transaction_id THEN 'loaded_and_rejected'
        WHEN raw.transaction_id = rejected.transaction_id THEN 'awaiting_purge'
        WHEN raw.transaction_id IS NOT NULL AND fact.transaction_id IS NULL THEN 'not_loaded'
        WHEN raw.transaction_id = fact.transaction_id AND (
            raw.customer_id IS DISTINCT FROM fact.customer_id
            OR raw.product_id IS DISTINCT FROM fact.product_id
            OR raw.purchase_date IS DISTINCT FROM fact.purchase_date
            OR raw.quantity IS DISTINCT FROM fact.quantity
            OR raw.purchase_amount IS DISTINCT FROM fact.purchase_amount) THEN 'changed'
    END AS finding,
    raw.purchase_amount AS raw_amount, fact.purchase_amount AS fact_amount
FROM raw_sales AS raw
FULL JOIN rejected_sales AS rejected USING (transaction_id)
FULL JOIN fact_sales AS fact USING (transaction_id)
WHERE finding IS NOT NULL
