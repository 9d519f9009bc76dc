SELECT nm_id, source,
    if(outcome = 'ok', r.attempt, NULL) AS attempt,
    if(outcome = 'ok', r.response_id, NULL) AS response_id,
    if(outcome = 'ok', r.body, '{}') AS body
FROM {{judged_responses}} AS r
QUALIFY row_number() OVER (
    PARTITION BY nm_id, source ORDER BY outcome <> 'ok', r.attempt, r.response_id
) = 1
