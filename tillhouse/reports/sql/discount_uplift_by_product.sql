-- Each product's discounted sales next to its full-price sales.
WITH kinds AS (
    SELECT product_id, (discount_pct > 0) IS TRUE AS is_discounted, count(*) AS sales,
        avg(quantity) AS units, avg(discount_pct) AS discount
    FROM fact_sales
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT product_id, reduced.sales AS discounted_sales, regular.sales AS full_price_sales,
    reduced.units AS discounted_units, regular.units AS full_price_units,
    reduced.units / regular.units AS unit_uplift, reduced.discount AS mean_discount_pct
FROM kinds AS reduced JOIN kinds AS regular USING (product_id)
WHERE reduced.is_discounted AND NOT regular.is_discounted
