WITH attempts AS (
    SELECT source, attempt,
        count(*) AS requests,
        count(*) FILTER (outcome = 'ok') AS successes,
        sum(elapsed_ms)::BIGINT AS total_ms,
        list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100]
            AS p95_ms
    FROM {{judged_responses}}
    GROUP BY source, attempt
)
SELECT source, attempt, requests, successes,
    successes / requests AS success_rate,
    sum(successes) OVER (PARTITION BY source ORDER BY attempt)
        / nullif(sum(successes) OVER (PARTITION BY source), 0) AS cumulative_share,
    total_ms,
    p95_ms
FROM attempts
