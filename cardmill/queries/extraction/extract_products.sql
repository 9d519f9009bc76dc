SELECT nm_id, id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
    category_id, category_parent_id, root, kind_id,
    unnest({{variant_names_of(card)}}),
    {{photo_urls}} AS image_urls,
    concat_ws(chr(10), name, brand, supplier, description) AS text_index
FROM {{records_of(SELECT DISTINCT nm_id FROM {{resolve_ids}} WHERE nm_id IS NOT NULL)}}
