-- The description in the content payload $1, with its tier.
SELECT arg_min(struct_pack(found, tier), (tier, coalesce(array_rank, 0), parent, name_rank))
FROM (
    SELECT *,
        list_position(['description', 'descriptionText', 'description_html', 'text'], member)
            AS name_rank,
        list_position(
            ['products', 'cards', 'list'], regexp_extract(path, '^\$\.data\.(\w+)\[\d+\]\.', 1)
        ) AS array_rank,
        CASE
            WHEN path = '$.description' THEN 1
            WHEN array_rank IS NOT NULL THEN 2
            WHEN path LIKE '$.data.%' THEN 3
            ELSE 4
        END AS tier
    FROM {{texts_in($1)}}
)
WHERE name_rank IS NOT NULL AND path LIKE '$.%'
