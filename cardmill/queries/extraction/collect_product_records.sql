SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS position,
    id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
    category_id, category_parent_id, root, kind_id, card_api, info_card_json, content_v2
FROM {{records_of({{resolve_ids}})}}
