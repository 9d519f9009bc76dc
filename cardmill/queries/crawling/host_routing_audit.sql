SELECT *, ids / sum(ids) OVER (PARTITION BY primary_host) AS share
FROM (
    SELECT primary_host, host AS served_by, count(*) AS answers, count(DISTINCT nm_id) AS ids
    FROM (SELECT *, {{host_of(vol)}} AS primary_host FROM {{served_info_cards}})
    GROUP BY ALL
)
