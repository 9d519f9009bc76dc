WITH pages AS (
    SELECT c.id AS cat_id, shard, unnest(generate_series(1, greatest(max(r.page), 1))) AS page
    FROM {{current_categories}} AS c
    LEFT JOIN catalog_responses AS r ON r.cat_id = c.id
    WHERE shard IS NOT NULL
    GROUP BY c.id, shard
)
SELECT cat_id, page::INTEGER AS page,
    if(success, 1, 0) AS region_rank,
    printf('https://catalog.example.com/catalog/%s/catalog?cat=%d&page=%d', shard, cat_id, page)
        AS url
FROM pages
LEFT JOIN {{resolve_catalog_pages}} AS settled USING (cat_id, page)
WHERE success IS NOT TRUE OR (settled.region_rank = 0 AND len(ids) = 0)
