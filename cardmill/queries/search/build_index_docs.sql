SELECT p.id, concat_ws(chr(10), p.name, brand, supplier, description) AS text_index, brand,
    c.name AS category, price::DOUBLE AS price, rating, feedbacks, embedding
FROM products AS p
LEFT JOIN {{current_categories}} AS c ON c.id = p.category_id
LEFT JOIN product_vectors AS v ON v.id = p.id
