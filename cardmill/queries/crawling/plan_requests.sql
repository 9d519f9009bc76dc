WITH attempts AS (
    SELECT *, unnest(range(1, 9))::INTEGER AS attempt, [0.5, 1, 2, 0]::DOUBLE[] AS waits
    FROM {{route_ids}}
)
SELECT nm_id, 'card_api' AS source, attempt,
    'https://card.example.com/cards/v2/detail?appType=1&curr=rub&dest=-1257786&spp=0&nm=' || nm_id
        AS url,
    waits[attempt] AS wait_after_s
FROM attempts
WHERE attempt <= 4
UNION ALL
SELECT nm_id, 'info_card_json', attempt,
    printf(
        'http://basket-%02d.example.com/vol%d/part%d/%d/info/ru/card.json',
        hosts[attempt], vol, part, nm_id
    ),
    waits[attempt]
FROM attempts
WHERE attempt <= least(len(hosts), 4)
UNION ALL
SELECT nm_id, 'content_v2', attempt,
    'https://content.example.com/content/'
        || if(attempt % 2 = 1, 'v2/cards/details', 'v1/cards/detail') || '?nm=' || nm_id,
    if(attempt % 2 = 0, waits[attempt // 2], 0)
FROM attempts
