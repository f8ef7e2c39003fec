-- Each customer's purchases in time order.
SELECT transaction_id, customer_id, sale_date, row_number() OVER history AS purchase_no,
    (sum(coalesce(purchase_amount, 0)) OVER history)::DOUBLE AS running_spend,
    (sale_date - lag(sale_date) OVER history)::INTEGER AS days_since_previous
FROM ${dated_facts}
WINDOW history AS (
    PARTITION BY customer_id ORDER BY sale_date, purchase_hour NULLS FIRST, transaction_id)
