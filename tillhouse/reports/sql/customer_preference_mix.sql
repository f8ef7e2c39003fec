-- The customer mart summarised by its two favourites.
SELECT preferred_category, preferred_buying_day, count(*) AS customers,
    coalesce(sum(total_amount::DECIMAL(38, 4)), 0)::DOUBLE AS total_spend,
    median(coalesce(total_amount, 0)) AS median_spend
FROM ${mart_customer_profile}
GROUP BY ALL
