-- Raw labels against stored labels, per member and attribute.
WITH customers AS (
    SELECT raw.*, stored FROM raw_sales AS raw JOIN dim_customer AS stored USING (customer_id)
), labels(attribute_name, member_id, stored_value, raw_value) AS (
    SELECT 'age_group', customer_id, stored.age_group, age_group FROM customers
    UNION ALL SELECT 'gender', customer_id, stored.gender, gender FROM customers
    UNION ALL SELECT 'city', customer_id, stored.city, city FROM customers
    UNION ALL SELECT 'customer_segment', customer_id, stored.customer_segment, customer_segment
    FROM customers
    UNION ALL SELECT 'product_category', product_id, stored.product_category, raw.product_category
    FROM raw_sales AS raw JOIN dim_product AS stored USING (product_id)
), counted AS (
    SELECT *, raw_value IS DISTINCT FROM stored_value AS differs,
        count(*) OVER (PARTITION BY attribute_name, member_id, raw_value) AS frequency
    FROM labels
    WHERE raw_value IS NOT NULL
)
SELECT attribute_name, member_id, stored_value, count(*) AS compared_rows,
    count(*) FILTER (differs) AS differing_rows,
    first(raw_value ORDER BY frequency DESC, raw_value) FILTER (differs) AS commonest_other
FROM counted
GROUP BY ALL
HAVING differing_rows > 0
