-- Per cycle and transaction: the first delivery's customer and the last one's other columns.
SELECT cycle_no, * EXCLUDE (cycle_no, delivery_id, source_kind, landed_at)
        REPLACE (first_value(customer_id) OVER arrival AS customer_id),
    source_kind AS winning_source, row_number() OVER arrival AS deliveries
FROM (SELECT DISTINCT * FROM landed_sales WHERE transaction_id IS NOT NULL)
WINDOW arrival AS (PARTITION BY cycle_no, transaction_id ORDER BY source_kind <> 'csv', delivery_id)
QUALIFY deliveries = count(*) OVER (PARTITION BY cycle_no, transaction_id)
