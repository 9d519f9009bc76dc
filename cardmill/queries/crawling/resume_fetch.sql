WITH limits AS (
    SELECT nm_id,
        unnest(['card_api', 'info_card_json', 'content_v2']) AS source,
        unnest([4, least(len(hosts), 4), 8]) AS most
    FROM {{route_ids}}
), progress AS (
    SELECT nm_id, source, most,
        coalesce(tried.attempts, 0) AS tried,
        won.response_id IS NOT NULL OR coalesce(tried.attempts, 0) >= most AS settled,
        won.body
    FROM limits
    LEFT JOIN (
        SELECT nm_id, source, max(attempt) AS attempts FROM responses GROUP BY ALL
    ) AS tried USING (nm_id, source)
    LEFT JOIN {{first_success}} AS won USING (nm_id, source)
), undescribed AS (
    SELECT nm_id
    FROM progress
    WHERE source = 'info_card_json' AND settled AND {{info_text_in(body)}} IS NULL
)
SELECT nm_id, source, tried + 1 AS next_attempt, (most - tried)::INTEGER AS attempts_left
FROM progress
WHERE NOT settled AND (source <> 'content_v2' OR nm_id IN (FROM undescribed))
