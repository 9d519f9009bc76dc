-- A row per listing response and id that it lists.
SELECT response_id, cat_id, page, unnest(ids) AS id FROM {{catalog_page_ids}}
