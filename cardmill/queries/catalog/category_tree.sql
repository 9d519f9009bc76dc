WITH RECURSIVE votes AS (
    SELECT category_id, category_parent_id, count(*) AS votes FROM products GROUP BY ALL
), nodes AS (
    SELECT category_id,
        nullif(
            first(category_parent_id ORDER BY votes DESC, category_parent_id NULLS LAST),
            category_id
        ) AS parent_id,
        coalesce(sum(votes), 0)::BIGINT AS own_products
    FROM (SELECT category_id FROM products UNION SELECT category_parent_id FROM products)
    LEFT JOIN votes USING (category_id)
    WHERE category_id IS NOT NULL
    GROUP BY category_id
), walks AS (
    SELECT category_id, own_products, [category_id] AS path, parent_id AS next_id FROM nodes
    UNION ALL
    SELECT walks.category_id, walks.own_products, list_append(path, next_id), nodes.parent_id
    FROM walks
    JOIN nodes ON nodes.category_id = next_id
    WHERE NOT list_contains(path, next_id)
), totals AS (
    SELECT path[-1] AS category_id, sum(own_products)::BIGINT AS total_products
    FROM walks
    GROUP BY path[-1]
)
SELECT category_id, parent_id, path[2:] AS ancestors, next_id IS NOT NULL AS looped,
    nodes.own_products, total_products
FROM nodes
JOIN walks USING (category_id)
JOIN totals USING (category_id)
WHERE next_id IS NULL OR list_contains(path, next_id)
