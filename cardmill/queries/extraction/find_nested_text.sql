WITH texts AS (
    SELECT payload_id, 'info_card_json' AS source, info_card_json AS payload FROM payloads
    UNION ALL
    SELECT payload_id, 'content_v2', content_v2 FROM payloads
), searched AS (
    SELECT *, (
        SELECT arg_min(struct_pack(member, found), (parent, member <> 'text'))
        FROM {{texts_in(payload)}}
        WHERE member IN ('text', 'description')
    ) AS hit
    FROM texts
)
SELECT payload_id, source, hit.member, hit.found FROM searched
