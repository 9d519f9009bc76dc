WITH cards AS (
    SELECT *, json_extract({{card_in(card_api)}}, '$.sizes[*]') AS entries FROM payloads
), sizes AS (
    SELECT payload_id, nm_id, unnest(entries) AS size, unnest(range(len(entries))) AS size_index
    FROM cards
)
SELECT payload_id, size_index::INTEGER AS size_index, nm_id,
    coalesce({{json_label(size -> 'name')}}, {{json_label(size -> 'origName')}}) AS size_name,
    unnest({{prices_of_size(size)}})
FROM sizes
WHERE json_type(size) = 'OBJECT'
