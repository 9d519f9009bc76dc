WITH flags AS (
    SELECT DISTINCT record_id, crawl_id,
        coalesce(COLUMNS(* EXCLUDE (record_id, crawl_id, fetched_at))::VARCHAR, '') <> '' AS "\0"
    FROM product_records
), shares AS (
    SELECT crawl_id, field,
        count(*) AS records,
        count(*) FILTER (is_filled) AS filled,
        filled / records AS share
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (record_id, crawl_id)) INTO NAME field VALUE is_filled)
    GROUP BY crawl_id, field
)
SELECT *, lag(share) OVER (PARTITION BY field ORDER BY crawl_id) AS previous_share FROM shares
