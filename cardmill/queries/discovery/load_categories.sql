WITH files AS (
    SELECT *, json_extract(document, '$[*]') AS listed
    FROM (SELECT *, {{parsed(body)}} AS document FROM category_files)
), entries AS (
    SELECT file_id, pos::INTEGER AS pos,
        {{json_identifier(entry -> 'id')}} AS id,
        {{json_string(entry -> 'name')}} AS name,
        {{json_string(entry -> 'shard')}} AS shard
    FROM (SELECT file_id, unnest(listed) AS entry, unnest(range(len(listed))) AS pos FROM files)
), valid AS (
    SELECT * FROM entries WHERE id IS NOT NULL AND name <> ''
)
SELECT *, NULL::VARCHAR AS error FROM valid
UNION ALL
SELECT file_id, -1, NULL, NULL, NULL,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_list'
        ELSE 'no_valid_entries'
    END
FROM files
ANTI JOIN valid USING (file_id)
