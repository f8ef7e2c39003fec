-- Every subset of every basket, grown one category at a time.
WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, sale_date, product_category
    FROM ${dated_facts} JOIN dim_product USING (product_id)
    WHERE product_category IS NOT NULL
), subsets AS (
    SELECT customer_id, sale_date, [product_category] AS categories FROM items
    UNION ALL
    SELECT customer_id, sale_date, list_append(categories, product_category)
    FROM subsets JOIN items USING (customer_id, sale_date)
    WHERE product_category > categories[-1]
), all_baskets AS (
    SELECT count(DISTINCT (customer_id, sale_date)) FROM items
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (FROM all_baskets) AS support
FROM subsets
GROUP BY categories
HAVING 200 * count(*) >= (FROM all_baskets)
