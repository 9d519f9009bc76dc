-- The rows of $1, which have nm_id, with the three payloads from the request log.
SELECT * REPLACE (if({{info_text_in(info_card_json)}} IS NULL, content_v2, '{}') AS content_v2)
FROM (
    SELECT asked.*,
        coalesce(card_api, '{}') AS card_api,
        coalesce(info_card_json, '{}') AS info_card_json,
        coalesce(content_v2, '{}') AS content_v2
    FROM $1 AS asked
    LEFT JOIN (
        SELECT nm_id,
            max(body) FILTER (source = 'card_api') AS card_api,
            max(body) FILTER (source = 'info_card_json') AS info_card_json,
            max(body) FILTER (source = 'content_v2') AS content_v2
        FROM {{first_success}}
        WHERE json_type({{parsed(body)}}) = 'OBJECT'
        GROUP BY nm_id
    ) USING (nm_id)
)
