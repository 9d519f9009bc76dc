WITH crawls AS (
    SELECT crawl_id, lag(crawl_id) OVER (ORDER BY crawl_id) AS previous
    FROM (SELECT DISTINCT crawl_id FROM product_records)
), lives AS (
    SELECT id, list(DISTINCT crawl_id) AS seen FROM product_records WHERE id > 0 GROUP BY id
), compared AS (
    SELECT crawl_id,
        list_contains(seen, crawl_id) AS is_here,
        coalesce(list_contains(seen, previous), false) AS was_here,
        list_min(seen) = crawl_id AS is_first
    FROM crawls
    LEFT JOIN lives ON list_min(seen) <= crawl_id
)
SELECT crawl_id,
    count(*) FILTER (is_here) AS products,
    count(*) FILTER (is_first) AS new,
    count(*) FILTER (is_here AND was_here) AS kept,
    count(*) FILTER (is_here AND NOT was_here AND NOT is_first) AS returned,
    count(*) FILTER (was_here AND NOT is_here) AS gone
FROM compared
GROUP BY crawl_id
