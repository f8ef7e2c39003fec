-- Each file's data lines, those that give no record, and its verdict.
WITH lines AS (
    SELECT object_key, line_no, line_no <> 1 AND line_text <> '' AS is_data,
        is_data AND transaction_id IS NULL AS is_bad
    FROM csv_lines LEFT JOIN ${csv_records} USING (object_key, line_no)
)
SELECT object_key, count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_bad) AS unreadable_lines, min(line_no) FILTER (is_bad) AS first_bad_line,
    CASE WHEN object_key NOT LIKE '%.csv' THEN 'ignored' WHEN data_lines = 0 THEN 'empty'
        WHEN unreadable_lines > 0 THEN 'failed' ELSE 'loadable' END AS verdict
FROM lines
GROUP BY object_key
