SELECT nm_id, card_api, info_card_json, content_v2
FROM {{payloads_of(SELECT DISTINCT nm_id FROM {{resolve_ids}} WHERE nm_id IS NOT NULL)}}
