SELECT id,
    arg_max(name, moment) FILTER (length(name) >= 3) AS name,
    arg_max(brand, moment) AS brand,
    arg_max(supplier, moment) AS supplier,
    arg_max(description, moment) FILTER (length(description) >= 10) AS description,
    arg_max(price, moment) FILTER (price <> 0) AS price,
    arg_max(sale_price, moment) FILTER (sale_price <> 0) AS sale_price,
    arg_max(rating, moment) AS rating,
    arg_max(feedbacks, moment) AS feedbacks,
    arg_max(category_id, moment) AS category_id,
    arg_max(category_parent_id, moment) AS category_parent_id,
    arg_max(root, moment) AS root,
    arg_max(kind_id, moment) AS kind_id,
    count(*) AS records,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM (SELECT DISTINCT *, struct_pack(fetched_at, record_id) AS moment FROM product_records)
WHERE id <> 0
GROUP BY id
