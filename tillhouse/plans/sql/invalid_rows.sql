-- The raw rows that break a rule.
SELECT *, ${first_broken_rule} AS rejection_reason FROM raw_sales WHERE rejection_reason IS NOT NULL
