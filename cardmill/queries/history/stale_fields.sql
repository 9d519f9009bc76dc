SELECT id, record_id, fetched_at,
    list_filter([
        if(p.name IS DISTINCT FROM r.name, 'name', NULL),
        if(p.brand IS DISTINCT FROM r.brand, 'brand', NULL),
        if(p.supplier IS DISTINCT FROM r.supplier, 'supplier', NULL),
        if(p.description IS DISTINCT FROM r.description, 'description', NULL),
        if(p.price IS DISTINCT FROM r.price, 'price', NULL),
        if(p.sale_price IS DISTINCT FROM r.sale_price, 'sale_price', NULL),
        if(p.rating IS DISTINCT FROM r.rating, 'rating', NULL),
        if(p.feedbacks IS DISTINCT FROM r.feedbacks, 'feedbacks', NULL),
        if(p.category_id IS DISTINCT FROM r.category_id, 'category_id', NULL),
        if(p.category_parent_id IS DISTINCT FROM r.category_parent_id, 'category_parent_id', NULL),
        if(p.root IS DISTINCT FROM r.root, 'root', NULL),
        if(p.kind_id IS DISTINCT FROM r.kind_id, 'kind_id', NULL)
    ], lambda field: field IS NOT NULL) AS changed_fields,
    r.price - p.price AS price_change
FROM products AS p
JOIN {{latest_valid_records}} AS r USING (id)
WHERE len(changed_fields) > 0
