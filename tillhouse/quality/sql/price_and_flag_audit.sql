-- Prices against the discount, and both flags against the date.
WITH prices AS (
    SELECT *, original_price::DECIMAL(19, 4) * (100 - discount_pct) * 0.01 AS due FROM fact_sales
), flags(transaction_id, check_name, found_value, expected_value) AS (
    SELECT transaction_id, 'is_weekend', is_weekend::DOUBLE, (isodow(sale_date) IN (6, 7))::DOUBLE
    FROM ${dated_facts}
    UNION ALL
    SELECT transaction_id, 'is_black_friday', is_black_friday::DOUBLE,
        (isodow(sale_date) = 5 AND month(sale_date) = 11 AND day(sale_date) BETWEEN 23 AND 29)::DOUBLE
    FROM ${dated_facts}
)
SELECT * FROM flags WHERE found_value <> expected_value
UNION ALL
SELECT transaction_id, 'final_price', final_price::DOUBLE, due::DOUBLE
FROM prices
WHERE abs(final_price - due) > 0.01
