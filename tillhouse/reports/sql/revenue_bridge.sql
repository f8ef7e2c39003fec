-- Each category's change in revenue from month to month, split by its causes.
WITH months AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS sale_month,
        sum(quantity)::DOUBLE AS units,
        sum(purchase_amount)::DOUBLE AS paid,
        sum(original_price::DECIMAL(19, 4) * quantity)::DOUBLE / units AS list_price,
        paid / units / list_price AS paid_share
    FROM ${dated_facts}
    WHERE quantity > 0 AND original_price > 0 AND purchase_amount IS NOT NULL
    GROUP BY product_id, sale_month
), shifted AS (
    SELECT * REPLACE ((sale_month + INTERVAL 1 MONTH)::DATE AS sale_month) FROM months
)
SELECT sale_month, product_category,
    coalesce(sum(prior.paid), 0) AS previous_revenue,
    coalesce(sum(this.paid) FILTER (prior.paid IS NULL), 0) AS gained_products,
    coalesce(-sum(prior.paid) FILTER (this.paid IS NULL), 0) AS lost_products,
    coalesce(sum((this.units - prior.units) * prior.paid / prior.units), 0) AS volume_effect,
    coalesce(sum(this.units * (this.list_price - prior.list_price) * prior.paid_share), 0)
        AS list_price_effect,
    coalesce(sum(this.paid - this.units * this.list_price * prior.paid_share), 0)
        AS discount_effect,
    coalesce(sum(this.paid), 0) AS revenue
FROM months this
FULL JOIN shifted prior USING (product_id, sale_month)
LEFT JOIN dim_product USING (product_id)
WHERE sale_month > (SELECT min(sale_month) FROM months)
    AND sale_month <= (SELECT max(sale_month) FROM months)
GROUP BY ALL
