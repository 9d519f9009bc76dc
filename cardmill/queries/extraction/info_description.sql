SELECT payload_id, {{info_text_in(info_card_json)}} AS description FROM payloads
