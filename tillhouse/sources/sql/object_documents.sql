-- The documents that are one complete JSON object.
SELECT * FROM sale_documents
WHERE CASE WHEN json_valid(doc_json) THEN json_type(doc_json) = 'OBJECT' END
