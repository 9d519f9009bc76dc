WITH sightings AS (
    SELECT *,
        row_number() OVER history AS step,
        count(*) OVER (PARTITION BY id) AS steps,
        price IS DISTINCT FROM lag(price) OVER history
            OR sale_price IS DISTINCT FROM lag(sale_price) OVER history AS starts
    FROM (SELECT DISTINCT * FROM product_records WHERE id <> 0 AND price <> 0)
    WINDOW history AS (PARTITION BY id ORDER BY fetched_at, record_id)
)
SELECT id, row_number() OVER periods AS version, price, sale_price,
    fetched_at AS valid_from,
    lead(fetched_at) OVER periods AS valid_to,
    coalesce(lead(step) OVER periods, steps + 1) - step AS records
FROM sightings
WHERE starts
WINDOW periods AS (PARTITION BY id ORDER BY step)
