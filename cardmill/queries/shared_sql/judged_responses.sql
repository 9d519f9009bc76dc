-- Each distinct response with its outcome.
SELECT DISTINCT *,
    CASE
        WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
        WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN coalesce(json_type({{parsed(body)}}), 'NULL') = 'NULL' THEN 'bad_json'
        ELSE 'ok'
    END AS outcome
FROM responses
