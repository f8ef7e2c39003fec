-- The columns in which each transaction's last file and last document differ.
WITH latest AS (
    SELECT * FROM landed_sales
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, source_kind ORDER BY cycle_no DESC, delivery_id DESC) = 1
), compared AS (
    SELECT transaction_id, line.delivery_id AS csv_delivery_id,
        doc.delivery_id AS document_delivery_id,
        array_to_string([
            name FOR name IN json_keys(to_json(line))[6:]
            IF (to_json(line) ->> name) IS DISTINCT FROM (to_json(doc) ->> name)
        ], ',') AS differing_columns,
        (doc.purchase_amount::DECIMAL(19, 4) - line.purchase_amount)::DECIMAL(19, 4) AS amount_gap
    FROM latest AS line JOIN latest AS doc USING (transaction_id)
    WHERE line.source_kind = 'csv' AND doc.source_kind = 'document'
)
SELECT * FROM compared WHERE differing_columns <> ''
