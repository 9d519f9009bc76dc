SELECT id, row_number() OVER (ORDER BY id) - 1 AS position
FROM (SELECT DISTINCT id FROM products WHERE id IS NOT NULL)
