-- Every waiting record with its version, its credited customer and what a load makes of it.
WITH records AS (
    SELECT 'csv' AS source_kind, object_key AS input_name, line_no FROM csv_lines
    WHERE object_key LIKE '%.csv' AND line_no <> 1 AND line_text <> ''
    UNION ALL
    SELECT 'document', doc_id, NULL FROM sale_documents
), readable AS (
    SELECT *, 'csv' AS source_kind, object_key AS input_name FROM ${csv_records}
    WHERE object_key LIKE '%.csv'
    UNION ALL BY NAME
    SELECT *, 'document' AS source_kind, doc_id AS input_name FROM ${document_records}
), versions AS (
    SELECT source_kind, input_name, line_no, transaction_id, ${first_broken_rule} AS broken_rule,
        row_number() OVER arrival AS version_no,
        first_value(customer_id) OVER arrival AS first_customer,
        lead(true) OVER arrival AS is_superseded
    FROM readable
    WINDOW arrival AS (PARTITION BY transaction_id ORDER BY source_kind, input_name, line_no)
)
SELECT records.*, versions.transaction_id, version_no,
    if(raw.transaction_id IS NULL, first_customer, raw.customer_id) AS credited_customer_id,
    CASE WHEN version_no IS NULL THEN 'unreadable'
        WHEN is_superseded THEN 'superseded'
        WHEN versions.transaction_id IN (SELECT transaction_id FROM rejected_sales)
            THEN 'rejected_before'
        WHEN broken_rule IS NOT NULL THEN 'rejected'
        WHEN versions.transaction_id IN (SELECT transaction_id FROM fact_sales)
            THEN 'already_loaded'
        WHEN credited_customer_id IS NULL THEN 'held_back'
        ELSE 'loaded' END AS outcome,
    if(NOT coalesce(is_superseded, false)
        AND versions.transaction_id NOT IN (SELECT transaction_id FROM rejected_sales),
        broken_rule, NULL) AS rejection_reason
FROM records
LEFT JOIN versions ON records.source_kind = versions.source_kind
    AND records.input_name = versions.input_name
    AND records.line_no IS NOT DISTINCT FROM versions.line_no
LEFT JOIN raw_sales raw ON raw.transaction_id = versions.transaction_id
