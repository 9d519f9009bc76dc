SELECT payload_id, list_sort(json_keys(card)) AS members
FROM (SELECT payload_id, {{card_in(card_api)}} AS card FROM payloads)
WHERE card IS NOT NULL
