WITH indexed AS (
    SELECT *, concat_ws(chr(10), name, brand, supplier, description) AS text_index FROM products
), fresh AS (
    SELECT *, concat_ws(chr(10), name, brand, supplier, description) AS text_index
    FROM {{latest_valid_records}}
)
SELECT f.id,
    CASE
        WHEN i.id IS NULL THEN 'insert'
        WHEN f.text_index <> i.text_index THEN 'reembed'
        WHEN (f.brand, f.category_id, f.price, f.rating, f.feedbacks)
            IS DISTINCT FROM (i.brand, i.category_id, i.price, i.rating, i.feedbacks) THEN 'patch'
    END AS action,
    f.text_index, f.brand, f.category_id, f.price::DOUBLE AS price, f.rating, f.feedbacks
FROM fresh AS f
LEFT JOIN indexed AS i ON i.id = f.id
WHERE action IS NOT NULL
