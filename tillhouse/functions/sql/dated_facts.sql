-- The facts that have a date, with their UTC day.
SELECT *, ${sale_day} AS sale_date FROM fact_sales WHERE purchase_date IS NOT NULL
