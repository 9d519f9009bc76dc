SELECT id,
    prices[1] AS price,
    prices[2] AS previous_price,
    list_min(prices) AS lowest_price,
    last_seen,
    coalesce(prices[1] < prices[2], false) AS dropped
FROM (
    SELECT id,
        list(price ORDER BY fetched_at DESC, record_id DESC) AS prices,
        max(fetched_at) AS last_seen
    FROM (SELECT DISTINCT * FROM product_records WHERE id > 0 AND price > 0)
    GROUP BY id
)
