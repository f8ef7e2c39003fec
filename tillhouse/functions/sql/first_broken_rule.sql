-- The reason for which a sale is rejected; null if it is valid.
CASE
    WHEN purchase_hour < 0 OR purchase_hour > 23 THEN 'Invalid purchase hour'
    WHEN discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100
        THEN 'Invalid discount percentage'
    WHEN quantity <= 0 THEN 'Invalid quantity'
    WHEN original_price <= 0 THEN 'Invalid original price'
    WHEN final_price <= 0 THEN 'Invalid final price'
    WHEN coalesce(abs(final_price::DECIMAL(19, 4) * quantity - purchase_amount) > 0.01, true)
        THEN 'Purchase amount mismatch'
    WHEN is_weekend IS NULL OR is_weekend NOT IN (0, 1) THEN 'Invalid weekend flag'
    WHEN is_black_friday IS NULL OR is_black_friday NOT IN (0, 1) THEN 'Invalid black friday flag'
END
