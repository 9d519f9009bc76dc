WITH RECURSIVE answers AS (
    SELECT nm_id, arg_max(id, payload_id) AS target
    FROM {{flat_cards_of(FROM payloads)}}
    GROUP BY nm_id
), pointers AS (
    SELECT * FROM answers WHERE target > 0 AND target <> nm_id
), arrivals AS (
    SELECT nm_id, nm_id AS final_id, 0::BIGINT AS hops
    FROM (SELECT nm_id FROM answers UNION SELECT target FROM pointers)
    WHERE nm_id NOT IN (SELECT nm_id FROM pointers)
    UNION ALL
    SELECT pointers.nm_id, final_id, hops + 1
    FROM arrivals
    JOIN pointers ON pointers.target = arrivals.nm_id
)
SELECT nm_id, final_id, hops, final_id IS NULL AS looped
FROM answers
LEFT JOIN arrivals USING (nm_id)
