WITH leads AS (
    SELECT *
    FROM products
    WHERE category_id IS NOT NULL AND feedbacks > 0
    QUALIFY coalesce(root, 0) <= 0
        OR row_number() OVER (PARTITION BY category_id, root ORDER BY feedbacks DESC, id) = 1
)
SELECT category_id,
    (row_number() OVER (PARTITION BY category_id ORDER BY feedbacks DESC, id))::INTEGER AS place,
    id, name, feedbacks, rating, price
FROM leads
QUALIFY place <= 10
