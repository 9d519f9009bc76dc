SELECT *
FROM (
    SELECT p.id, {{cleaned(p.name)}} AS title, {{cleaned(p.description)}} AS description, brand,
        c.name AS category, price::DOUBLE AS price, rating, feedbacks
    FROM products AS p
    LEFT JOIN {{current_categories}} AS c ON c.id = p.category_id
)
WHERE title <> '' AND description <> ''
