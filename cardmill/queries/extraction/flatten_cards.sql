SELECT payload_id, has_card, id, name, brand, supplier, price, sale_price, rating, feedbacks,
    category_id, category_parent_id, root, kind_id
FROM {{flat_cards_of(FROM payloads)}}
