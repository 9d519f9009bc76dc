WITH cards AS (
    SELECT payload_id, nm_id AS id, {{parsed(info_card_json)}} -> '$.options' AS options FROM payloads
), latest AS (
    SELECT id, arg_max(options, payload_id) AS options FROM cards WHERE json_type(options) = 'ARRAY' GROUP BY id
), entries AS (
    SELECT id, category_id, unnest(json_extract(options, '$[*]')) AS entry FROM latest JOIN products USING (id)
), pairs AS (
    SELECT DISTINCT id, category_id,
        {{stripped({{json_string(entry -> '$.name')}})}} AS attribute,
        {{stripped({{json_string(entry -> '$.value')}})}} AS value
    FROM entries
)
SELECT DISTINCT category_id, attribute, value,
    count(*) OVER (PARTITION BY category_id, attribute, value) AS products,
    count(DISTINCT id) OVER (PARTITION BY category_id, attribute) AS with_attribute
FROM pairs
WHERE attribute <> '' AND value <> ''
