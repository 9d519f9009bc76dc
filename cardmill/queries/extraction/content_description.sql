SELECT payload_id, hit.found AS description, hit.tier
FROM (SELECT payload_id, {{content_text_in(content_v2)}} AS hit FROM payloads)
