-- Documents per field name and JSON type, with absent sale columns and unreadable texts.
WITH expected AS (
    SELECT list(column_name) AS names FROM (DESCRIBE raw_sales)
), fields AS ${document_fields}, findings(field_name, json_type) AS (
    SELECT field_name, CASE WHEN value_type = 'VARCHAR' THEN 'string'
        WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(value_type) END
    FROM fields
    UNION ALL
    SELECT field_name, 'absent'
    FROM (SELECT doc_id, unnest((FROM expected)) AS field_name FROM ${object_documents})
    ANTI JOIN fields USING (doc_id, field_name)
    UNION ALL
    SELECT '*', 'unreadable' FROM sale_documents ANTI JOIN ${object_documents} USING (doc_id)
)
SELECT field_name, json_type, count(*) AS doc_count,
    list_contains((FROM expected), field_name) AS is_expected
FROM findings
GROUP BY field_name, json_type
