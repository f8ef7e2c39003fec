-- The readable documents: each sale field becomes a cell, null if it has the wrong type.
WITH wanted AS (
    SELECT doc_id, cycle_no, unnest(range(1, 19)) AS place,
        unnest((SELECT list(column_name) FROM (DESCRIBE raw_sales))) AS field_name
    FROM ${object_documents}
), split AS (
    SELECT doc_id, cycle_no, list(CASE
        WHEN coalesce(value_type, 'NULL') = 'NULL' THEN ''
        WHEN place IN (10, 12, 16, 17, 18)
            THEN regexp_replace(field_value ->> '$', '^( *-?\d+)\.\d+ *$', '\1')
        WHEN place IN (9, 11, 13) OR value_type IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN field_value ->> '$'
        END ORDER BY place) AS cells
    FROM wanted LEFT JOIN ${document_fields} USING (doc_id, field_name)
    GROUP BY ALL
)
SELECT * FROM ${typed_cells}
