SELECT 'unresolvable_id' AS kind, count(*) AS warnings
FROM id_lines
WHERE {{stripped(line)}} <> '' AND {{id_in(line)}} IS NULL
UNION ALL
SELECT 'failed_request', count(*) FROM {{judged_responses}} WHERE outcome <> 'ok'
UNION ALL
SELECT 'card_without_product', count(*)
FROM payloads
WHERE len(json_keys({{parsed(card_api)}})) > 0 AND {{card_in(card_api)}} IS NULL
UNION ALL
SELECT 'missing_description', count(*)
FROM payloads
WHERE {{info_text_in(info_card_json)}} IS NULL AND {{content_text_in(content_v2)}} IS NULL
UNION ALL
SELECT 'malformed_line', count(*) FROM {{gated_feed}} WHERE fault IN ('malformed', 'not_object')
