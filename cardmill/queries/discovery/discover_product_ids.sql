SELECT id, row_number() OVER (ORDER BY id) - 1 AS position
FROM (
    SELECT DISTINCT unnest(ids) AS id
    FROM {{resolve_catalog_pages}}
    WHERE cat_id IN (SELECT picked.id FROM {{find_categories}} AS picked WHERE shard IS NOT NULL)
)
