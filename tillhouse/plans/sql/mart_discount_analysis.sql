-- Units, revenue and transactions with and without a discount.
SELECT ${discount_class} AS discount_type,
    round(coalesce(sum(quantity), 0))::BIGINT AS total_quantity,
    sum(purchase_amount)::DOUBLE AS total_amount, count(*) AS transaction_count
FROM fact_sales
GROUP BY ALL
