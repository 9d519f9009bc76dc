SELECT floor(nm_id / 10000000)::BIGINT * 10000000 AS block_start,
    count(*) AS probed,
    count(*) FILTER (p.live) AS live,
    avg(p.live::INTEGER) AS live_rate
FROM {{probed_ids}} AS p
GROUP BY block_start
