-- Every id that each linked customer id can reach.
WITH RECURSIVE mentions AS (
    SELECT DISTINCT transaction_id, customer_id FROM landed_sales
), links AS (
    SELECT DISTINCT one.customer_id, another.customer_id AS other
    FROM mentions AS one JOIN mentions AS another USING (transaction_id)
    WHERE one.customer_id <> another.customer_id
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.customer_id, links.other
    FROM reached JOIN links ON reached.other = links.customer_id
)
SELECT *
FROM (SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN (SELECT customer_id, count(*) AS direct_links FROM links GROUP BY ALL) USING (customer_id)
