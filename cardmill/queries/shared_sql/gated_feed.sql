-- Each feed line with its product fields and its fault, which is null if the line is valid.
SELECT *,
    CASE
        WHEN {{stripped(line)}} = '' THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        WHEN json_type(record) <> 'OBJECT' THEN 'not_object'
        ELSE {{gate_fault}}
    END AS fault
FROM (
    SELECT *,
        {{json_integer(record -> 'id')}} AS id,
        {{json_string(record -> 'name')}} AS name,
        {{json_string(record -> 'brand')}} AS brand,
        {{json_string(record -> 'supplier')}} AS supplier,
        {{json_string(record -> 'description')}} AS description,
        {{json_integer(record -> 'price')}} AS price,
        {{json_integer(record -> 'sale_price')}} AS sale_price,
        {{json_number(record -> 'rating')}} AS rating,
        {{json_integer(record -> 'feedbacks')}} AS feedbacks,
        {{json_integer(record -> 'category_id')}} AS category_id,
        {{json_integer(record -> 'category_parent_id')}} AS category_parent_id,
        {{json_integer(record -> 'root')}} AS root,
        {{json_integer(record -> 'kind_id')}} AS kind_id
    FROM (SELECT *, {{parsed(line)}} AS record FROM feed_lines)
)
