-- The top-level fields of every document that is a JSON object; of a repeated name the last.
WITH fields AS (
    SELECT doc_id, unnest(json_keys(doc_json)) AS field_name,
        unnest(json_extract(doc_json, '$.*')) AS field_value,
        generate_subscripts(json_keys(doc_json), 1) AS place
    FROM ${object_documents}
)
SELECT doc_id, field_name, field_value, coalesce(json_type(field_value), 'NULL') AS value_type
FROM fields
QUALIFY place = max(place) OVER (PARTITION BY doc_id, field_name)
