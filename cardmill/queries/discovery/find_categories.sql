WITH matched AS (
    SELECT selector_id,
        s.cat_id IS NULL AND coalesce(s.name, '') = '' AS is_empty,
        count(c.pos) OVER (PARTITION BY selector_id) AS matches,
        c.*
    FROM category_selectors AS s
    LEFT JOIN categories AS c
        ON c.id IS NOT NULL AND c.name <> ''
        AND if(s.cat_id IS NULL, lower(c.name) = lower(s.name), c.id = s.cat_id)
    QUALIFY row_number() OVER (PARTITION BY selector_id ORDER BY c.pos) = 1
)
SELECT selector_id,
    CASE
        WHEN is_empty THEN 'no_selector'
        WHEN matches = 0 THEN 'not_found'
        WHEN matches = 1 THEN 'found'
        ELSE 'ambiguous'
    END AS outcome,
    matches, pos, id, name, shard
FROM matched
