SELECT id,
    count(*) AS tries,
    max(fetched_at) AS last_tried,
    last(fault ORDER BY fetched_at, record_id) AS reason
FROM (SELECT DISTINCT *, {{gate_fault}} AS fault FROM product_records)
WHERE id > 0 AND id::VARCHAR NOT IN (SELECT id FROM loaded_ids WHERE id IS NOT NULL)
GROUP BY id
HAVING count(fault) = count(*)
