SELECT
    CASE grouping(category_parent_id, category_id)
        WHEN 0 THEN 'category' WHEN 1 THEN 'parent' ELSE 'total'
    END AS level,
    category_parent_id,
    category_id,
    count(*) AS products,
    count(DISTINCT brand) AS brands,
    count(DISTINCT supplier) AS suppliers,
    min(price) AS min_price,
    median(price) AS median_price,
    max(price) AS max_price,
    avg(1 - sale_price / price) FILTER (sale_price BETWEEN 1 AND price) AS mean_discount
FROM products
WHERE price > 0
GROUP BY ROLLUP (category_parent_id, category_id)
