WITH kept AS (
    SELECT *
    FROM (SELECT *, dense_rank() OVER (ORDER BY crawl_id) AS step FROM product_records)
    WHERE id > 0 AND price > 0
    QUALIFY row_number() OVER (PARTITION BY id, step ORDER BY fetched_at DESC, record_id DESC) = 1
), links AS (
    SELECT later.category_id, later.crawl_id,
        count(*) AS matched,
        geomean(later.price / earlier.price) AS link
    FROM kept AS later
    JOIN kept AS earlier ON earlier.id = later.id AND earlier.step = later.step - 1
    WHERE later.category_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category_id ORDER BY crawl_id) AS price_index
FROM links
