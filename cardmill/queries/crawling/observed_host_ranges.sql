WITH owners AS (
    SELECT vol, host, count(DISTINCT nm_id) AS served
    FROM {{served_info_cards}}
    GROUP BY vol, host
    QUALIFY row_number() OVER (PARTITION BY vol ORDER BY served DESC, host) = 1
), stretches AS (
    SELECT *,
        row_number() OVER (ORDER BY vol) - row_number() OVER (PARTITION BY host ORDER BY vol)
            AS stretch
    FROM owners
)
SELECT min(vol) AS lo_vol, max(vol) AS hi_vol, host, count(*) AS vols, sum(served)::BIGINT AS ids
FROM stretches
GROUP BY host, stretch
