-- The UTC day of a sale.
(purchase_date AT TIME ZONE 'UTC')::DATE
