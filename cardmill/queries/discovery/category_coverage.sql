WITH pairs AS (
    SELECT category_id, id, bool_or(listed) AS is_listed, bool_or(NOT listed) AS is_filed
    FROM (
        SELECT cat_id AS category_id, id, true AS listed FROM {{listed_ids}}
        UNION ALL
        SELECT category_id, id, false FROM products WHERE category_id IS NOT NULL
    )
    GROUP BY category_id, id
), counted AS (
    SELECT category_id,
        count(*) FILTER (is_listed) AS listed,
        count(*) FILTER (is_listed AND is_loaded) AS loaded,
        count(*) FILTER (is_listed AND is_loaded AND NOT is_filed) AS filed_elsewhere,
        count(*) FILTER (NOT is_listed) AS unlisted
    FROM (SELECT *, id IN (SELECT id FROM products) AS is_loaded FROM pairs)
    GROUP BY category_id
)
SELECT *, loaded / nullif(listed, 0) AS coverage FROM counted
