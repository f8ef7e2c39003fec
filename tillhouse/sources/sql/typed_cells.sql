-- The readable rows of a relation named split, with its 18 cells as the sale columns.
WITH converted AS (
    SELECT *,
        [if(cell = '', 'UNKNOWN', cell) FOR cell IN cells] AS texts,
        [if(regexp_full_match(cell, ' *-?\d+(\.\d+)? *'), TRY_CAST(cell AS DECIMAL(18, 4)), NULL)
            FOR cell IN cells] AS numbers,
        regexp_extract(cells[15], '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d:\d\d))?'
            || '(Z|[+-]\d\d:\d\d)?$', ['day', 'clock', 'zone']) AS moment
    FROM split
    WHERE len(cells) = 18 AND list_count(cells) = 18
)
SELECT * EXCLUDE (cells, texts, numbers, moment),
    cells[1] AS transaction_id, texts[2] AS customer_id, texts[3] AS age_group, texts[4] AS gender,
    texts[5] AS city, texts[6] AS customer_segment, texts[7] AS product_id,
    texts[8] AS product_category, numbers[9] AS original_price, numbers[10] AS discount_pct,
    numbers[11] AS final_price, numbers[12] AS quantity, numbers[13] AS purchase_amount,
    texts[14] AS payment_method,
    TRY_CAST(moment.day || ' ' || coalesce(nullif(moment.clock, ''), '00:00:00')
        || coalesce(nullif(moment.zone, ''), 'Z') AS TIMESTAMPTZ) AS purchase_date,
    if(numbers[16] IS NULL, NULL, TRY_CAST(TRY_CAST(cells[16] AS DECIMAL(18, 0)) AS INTEGER))
        AS purchase_hour,
    numbers[17] AS is_weekend, numbers[18] AS is_black_friday
FROM converted
WHERE transaction_id <> '' AND purchase_date IS NOT NULL AND purchase_hour IS NOT NULL
    AND list_bool_and([
        numbers[place] IS NOT NULL OR trim(cells[place], ' ') = ''
        FOR place IN [9, 10, 11, 12, 13, 17, 18]
    ])
