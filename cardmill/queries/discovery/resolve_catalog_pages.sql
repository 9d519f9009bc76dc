WITH regions AS (
    SELECT cat_id, page,
        arg_max(ids, response_id) FILTER (success AND region_rank = 0) AS base,
        arg_max(ids, response_id) FILTER (success AND region_rank = 1) AS fallback
    FROM {{catalog_page_ids}}
    GROUP BY cat_id, page
)
SELECT cat_id, page,
    base IS NOT NULL AS success,
    CASE WHEN success THEN (len(base) = 0 AND fallback IS NOT NULL)::INTEGER END AS region_rank,
    CASE region_rank WHEN 0 THEN base WHEN 1 THEN fallback ELSE [] END AS ids
FROM regions
