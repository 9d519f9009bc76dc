SELECT id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
    category_id, category_parent_id, shard
FROM {{dedup_keep_last}}
JOIN {{assign_shards}} USING (record_id, id)
