-- The least-squares line of quantity on discount per category.
WITH points AS (
    SELECT product_category, quantity AS y, discount_pct AS x
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    WHERE quantity IS NOT NULL AND discount_pct IS NOT NULL
), lines AS (
    SELECT product_category, count(*) AS transactions, avg(x) AS mean_x, avg(y) AS mean_y,
        if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
    FROM points
    GROUP BY ALL
)
SELECT product_category, transactions, mean_y - slope * mean_x AS intercept, slope, r_squared
FROM lines
