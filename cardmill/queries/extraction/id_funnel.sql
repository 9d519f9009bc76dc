WITH wanted AS (
    SELECT DISTINCT nm_id
    FROM (SELECT {{text_integer(line)}} AS nm_id FROM id_lines)
    WHERE nm_id > 0
), staged AS (
    SELECT nm_id,
        CASE
            WHEN nm_id NOT IN (SELECT nm_id FROM responses) THEN 'not_requested'
            WHEN nm_id NOT IN (SELECT nm_id FROM {{probed_ids}}) THEN 'card_failed'
            WHEN NOT has_card THEN 'no_product'
            ELSE coalesce({{gate_fault}}, 'loadable')
        END AS stage
    FROM {{records_of(FROM wanted)}}
), stages AS (
    SELECT unnest(range(8)) AS step, unnest([
        'not_requested', 'card_failed', 'no_product', 'bad_id', 'bad_price', 'bad_name',
        'bad_description', 'loadable'
    ]) AS stage
)
SELECT stage, count(nm_id) AS ids, (sum(count(nm_id)) OVER (ORDER BY step DESC))::BIGINT AS reached
FROM stages
LEFT JOIN staged USING (stage)
GROUP BY stage, step
