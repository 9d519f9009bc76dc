-- The first row of each category id that has a name.
SELECT *
FROM categories
WHERE id IS NOT NULL AND name <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
