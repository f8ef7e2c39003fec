-- Discounted sales against the lowest list price of the 30 days before.
WITH priced AS (
    SELECT *, min(original_price) OVER (PARTITION BY product_id ORDER BY sale_date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_low
    FROM ${dated_facts}
    WHERE original_price > 0
)
SELECT transaction_id, product_id, sale_date, prior_low,
    original_price::DOUBLE / prior_low AS markup_ratio, final_price < prior_low AS is_real_saving
FROM priced
WHERE discount_pct > 0
