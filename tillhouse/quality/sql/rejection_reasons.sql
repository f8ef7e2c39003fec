-- Each invalid delivery with its first reason and the numbers of all broken rules.
SELECT DISTINCT delivery_id, transaction_id, ${first_broken_rule} AS rejection_reason,
    concat_ws(',',
        if(purchase_hour < 0 OR purchase_hour > 23, 1, NULL),
        if(discount_pct BETWEEN 0 AND 100, NULL, 2),
        if(quantity <= 0, 3, NULL),
        if(original_price <= 0, 4, NULL),
        if(final_price <= 0, 5, NULL),
        if(abs(final_price::DECIMAL(19, 4) * quantity - purchase_amount) <= 0.01, NULL, 6),
        if(is_weekend IN (0, 1), NULL, 7),
        if(is_black_friday IN (0, 1), NULL, 8)
    ) AS broken_rules
FROM landed_sales
WHERE broken_rules <> ''
