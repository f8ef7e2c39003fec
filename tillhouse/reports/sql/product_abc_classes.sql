-- Products by falling revenue, classed by the revenue before them.
WITH products AS (
    SELECT product_id, coalesce(sum(purchase_amount), 0) AS amount FROM fact_sales GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(amount) OVER ranking AS so_far,
        sum(amount) OVER () AS overall
    FROM products
    WINDOW ranking AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS revenue, place,
    so_far::DOUBLE / nullif(overall, 0) AS cumulative_share,
    CASE WHEN so_far - amount < 0.8 * overall THEN 'A'
        WHEN so_far - amount < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
