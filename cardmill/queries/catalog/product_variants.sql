SELECT root, unnest(ids) AS id, * EXCLUDE (root, ids) FROM {{variant_groups}}
