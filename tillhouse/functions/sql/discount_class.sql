-- Whether a sale had a discount.
CASE WHEN discount_pct > 0 THEN 'DISCOUNT' ELSE 'NO_DISCOUNT' END
