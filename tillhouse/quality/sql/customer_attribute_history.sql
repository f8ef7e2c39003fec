-- Runs of equal attributes: within a run, the two row numbers differ by a constant.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cycle_no, delivery_id) AS place,
        place - row_number() OVER (
            PARTITION BY customer_id, age_group, gender, city, customer_segment
            ORDER BY cycle_no, delivery_id) AS run
    FROM (SELECT DISTINCT * FROM landed_sales WHERE customer_id IS NOT NULL)
), runs AS (
    SELECT customer_id, age_group, gender, city, customer_segment, run, count(*) AS deliveries,
        arg_min(landed_at, place) AS valid_from, min(place) AS first_place
    FROM numbered
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER history AS version_no, age_group, gender, city,
    customer_segment, deliveries, valid_from, lead(valid_from) OVER history AS valid_to
FROM runs
WINDOW history AS (PARTITION BY customer_id ORDER BY first_place)
