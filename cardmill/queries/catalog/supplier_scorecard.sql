WITH placed AS (
    SELECT *,
        median(price) FILTER (price > 0 AND category_id IS NOT NULL) OVER (PARTITION BY category_id)
            AS median_price,
        count(*) OVER (PARTITION BY supplier, category_id) AS in_category,
        if(feedbacks > 0 AND rating BETWEEN 1 AND 5, feedbacks, NULL) AS weight
    FROM products
)
SELECT supplier,
    count(*) AS products,
    count(DISTINCT category_id) AS categories,
    arg_min(category_id, (-in_category, category_id)) AS main_category_id,
    sum(greatest(feedbacks, 0))::BIGINT AS feedbacks,
    sum(rating * weight) / sum(weight) AS rating,
    geomean(if(price > 0, price / median_price, NULL)) AS price_level
FROM placed
WHERE supplier IS NOT NULL
GROUP BY supplier
