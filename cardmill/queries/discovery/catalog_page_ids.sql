WITH pages AS (
    SELECT DISTINCT response_id, cat_id, page, region_rank,
        if(status BETWEEN 200 AND 299 AND content_type ILIKE '%json%', {{parsed(body)}}, NULL)
            AS document
    FROM catalog_responses
)
SELECT response_id, cat_id, page, region_rank,
    document IS NOT NULL AS success,
    list_sort(list_distinct(coalesce(
        [{{json_identifier(p -> 'id')}} FOR p IN json_extract(document, '$.data.products[*]')], []
    ))) AS ids
FROM pages
