SELECT payload_id, id, {{photo_urls}} AS image_urls FROM {{flat_cards_of(FROM payloads)}}
