SELECT nm_id, id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
    category_id, category_parent_id, root, kind_id
FROM {{records_of(SELECT DISTINCT nm_id FROM responses)}}
