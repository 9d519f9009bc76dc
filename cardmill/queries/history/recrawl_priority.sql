WITH seen AS (
    SELECT id, min(epoch_us(fetched_at)) AS earliest, max(epoch_us(fetched_at)) AS latest,
        (SELECT max(epoch_us(fetched_at)) FROM product_records) AS now
    FROM product_records
    WHERE price <> 0
    GROUP BY id
)
SELECT id, changes,
    (latest - earliest) / 86400e6 AS days_watched,
    (now - latest) / 86400e6 AS days_unseen,
    1 - exp(-(changes + 1) / (days_watched + 30) * days_unseen) AS stale_chance
FROM (SELECT id, count(*) - 1 AS changes FROM {{price_history}} GROUP BY id)
JOIN seen USING (id)
