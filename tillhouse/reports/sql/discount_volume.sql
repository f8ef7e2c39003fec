-- Volume and units per transaction with and without a discount.
SELECT ${discount_class} AS discount_type, count(*) AS transactions,
    count(*) / (SELECT count(*) FROM fact_sales) AS transaction_share,
    avg(quantity) AS units_per_transaction,
    avg(quantity) / (
        SELECT nullif(avg(quantity), 0) FROM fact_sales WHERE (discount_pct > 0) IS NOT TRUE
    ) AS uplift
FROM fact_sales
GROUP BY discount_type
