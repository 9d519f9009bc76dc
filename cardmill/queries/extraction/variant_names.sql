SELECT payload_id, unnest({{variant_names_of(card)}})
FROM (SELECT payload_id, {{card_in(card_api)}} AS card FROM payloads)
