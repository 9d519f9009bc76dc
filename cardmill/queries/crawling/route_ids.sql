WITH placed AS (
    SELECT DISTINCT nm_id, nm_id // 100000 AS vol, nm_id // 1000 AS part
    FROM {{resolve_ids}}
    WHERE nm_id IS NOT NULL
), routed AS (
    SELECT *, {{host_of(vol)}} AS primary_host, greatest((vol + 159) // 160, 1) AS base FROM placed
), guessed AS (
    SELECT *, [primary_host, base, base - 1, base + 1, base - 2, base + 2] AS guesses FROM routed
)
SELECT nm_id, vol, part, primary_host,
    list_filter(
        guesses, lambda host, i: host BETWEEN 1 AND 32 AND list_position(guesses, host) = i
    )::INTEGER[] AS hosts
FROM guessed
