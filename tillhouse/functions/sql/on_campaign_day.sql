-- Whether a column named sale_date is the Friday from 23 to 29 November.
dayname(sale_date) = 'Friday' AND month(sale_date) = 11 AND day(sale_date) BETWEEN 23 AND 29
