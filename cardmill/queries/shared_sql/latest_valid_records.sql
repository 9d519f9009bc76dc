-- The most recent record of each id among those that pass the quality gate.
SELECT *
FROM product_records
WHERE {{gate_fault}} IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
