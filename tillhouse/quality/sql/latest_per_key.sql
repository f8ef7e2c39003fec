-- Each customer's last delivery and the number of their deliveries.
SELECT customer_id, delivery_id, age_group, gender, city, customer_segment,
    count(DISTINCT delivery_id) OVER (PARTITION BY customer_id) AS versions
FROM landed_sales
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cycle_no DESC, delivery_id DESC) = 1
