-- Revenue at list prices against actual revenue, per discount level.
WITH priced AS (
    SELECT coalesce(discount_pct, 0)::DECIMAL(18, 4) AS discount_pct,
        original_price::DECIMAL(19, 4) * quantity AS at_list, purchase_amount
    FROM fact_sales
    WHERE at_list IS NOT NULL AND purchase_amount IS NOT NULL
)
SELECT discount_pct, count(*) AS transactions, sum(at_list)::DOUBLE AS list_revenue,
    sum(purchase_amount)::DOUBLE AS actual_revenue,
    sum(at_list - purchase_amount)::DOUBLE AS revenue_given_up,
    revenue_given_up / nullif(list_revenue, 0) AS given_up_share
FROM priced
GROUP BY discount_pct
