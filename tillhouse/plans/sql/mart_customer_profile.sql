-- Each customer's totals and two favourites.
SELECT *
FROM ${customer_totals}
JOIN ${favorite_category} USING (customer_id)
JOIN ${favorite_day} USING (customer_id)
