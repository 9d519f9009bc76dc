-- The distinct ok info card responses that name their host.
SELECT nm_id, floor(nm_id / 100000)::BIGINT AS vol, host
FROM {{judged_responses}}
WHERE source = 'info_card_json' AND host IS NOT NULL AND outcome = 'ok'
