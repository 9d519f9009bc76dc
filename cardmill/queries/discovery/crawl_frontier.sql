SELECT id,
    count(DISTINCT cat_id) AS categories,
    min(page) AS best_page,
    min(fetched_at) AS first_seen
FROM {{listed_ids}}
JOIN catalog_responses USING (response_id, cat_id, page)
WHERE id > 0
    AND id NOT IN (SELECT nm_id FROM responses)
    AND id::VARCHAR NOT IN (SELECT id FROM loaded_ids WHERE id IS NOT NULL)
GROUP BY id
