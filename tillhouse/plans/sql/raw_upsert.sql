-- The raw table after all deliveries, each row compared with what was stored.
WITH merged AS (
    SELECT * EXCLUDE (delivery_id, cycle_no, source_kind, landed_at)
        REPLACE (first_value(customer_id) OVER arrival AS customer_id)
    FROM (FROM raw_sales UNION ALL BY NAME FROM landed_sales WHERE transaction_id IS NOT NULL)
    WINDOW arrival AS (PARTITION BY transaction_id ORDER BY cycle_no NULLS FIRST, delivery_id)
    QUALIFY row_number() OVER arrival = count(*) OVER (PARTITION BY transaction_id)
)
SELECT *, CASE
        WHEN transaction_id NOT IN (SELECT transaction_id FROM raw_sales) THEN 'inserted'
        WHEN transaction_id IN (SELECT transaction_id FROM (FROM merged EXCEPT FROM raw_sales))
            THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM merged
