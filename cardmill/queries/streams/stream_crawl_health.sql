SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start,
    source,
    count(*) AS requests,
    count(*) FILTER (outcome = 'transport_error') AS transport_errors,
    count(*) FILTER (outcome = 'http_error' AND status = 429) AS rate_limited,
    count(*) FILTER (outcome = 'http_error' AND status <> 429) AS http_errors,
    count(*) FILTER (outcome = 'bad_json') AS bad_json,
    count(*) FILTER (outcome = 'ok') AS successes,
    avg(elapsed_ms) AS mean_ms
FROM {{judged_responses}}
GROUP BY window_start, source
