WITH texts AS (
    UNPIVOT payloads ON card_api, info_card_json, content_v2 INTO NAME source VALUE payload
), documents AS (
    SELECT payload_id, source, {{parsed(payload)}} AS document FROM texts
), visited AS (
    SELECT payload_id, source,
        replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
        CASE
            WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type)
        END AS json_type
    FROM documents, LATERAL json_tree(document) AS node
    UNION ALL
    SELECT payload_id, source, '$', 'invalid' FROM documents WHERE document IS NULL
)
SELECT source, path, json_type,
    count(*) AS occurrences,
    count(DISTINCT payload_id) AS payloads,
    min(payload_id) AS first_payload_id
FROM visited
GROUP BY source, path, json_type
