WITH marked AS (
    SELECT DISTINCT *, error IS NOT NULL OR status IS NULL OR status = 429 OR status >= 500 AS down
    FROM responses
), timeline AS (
    SELECT *,
        count(*) FILTER (NOT down) OVER (PARTITION BY source, host ORDER BY fetched_at, response_id)
            AS ups_before
    FROM marked
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    source,
    host,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS failures,
    count(DISTINCT nm_id) AS ids
FROM timeline
WHERE down
GROUP BY source, host, ups_before
HAVING count(*) >= 3
