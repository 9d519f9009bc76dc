SELECT id, name, brand, supplier,
    coalesce({{info_text_in(info_card_json)}}, {{content_text_in(content_v2)}}.found)
        AS description,
    price, sale_price, rating, feedbacks, category_id, category_parent_id, root, kind_id
FROM {{priced_cards_of(FROM payloads)}}
