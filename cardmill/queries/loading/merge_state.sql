WITH old AS (SELECT DISTINCT id FROM loaded_ids WHERE id IS NOT NULL)
SELECT id, id NOT IN (FROM old) AS added, row_number() OVER (ORDER BY id) - 1 AS position
FROM (FROM old UNION SELECT id::VARCHAR FROM products)
