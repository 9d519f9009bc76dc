SELECT root,
    count(*) AS variants,
    list(id ORDER BY id) AS ids,
    min(price) FILTER (price > 0) AS min_price,
    max(price) FILTER (price > 0) AS max_price,
    first(id ORDER BY feedbacks DESC NULLS LAST, id) AS lead_id,
    first(name ORDER BY feedbacks DESC NULLS LAST, id) AS lead_name,
    count(DISTINCT category_id) AS categories
FROM products
WHERE root > 0
GROUP BY root
