SELECT * FROM {{dedup_keep_last}} AS kept ANTI JOIN loaded_ids ON loaded_ids.id = kept.id::VARCHAR
