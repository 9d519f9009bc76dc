-- The first check of the quality gate that a record fails.
CASE
    WHEN coalesce(id, 0) = 0 THEN 'bad_id'
    WHEN coalesce(price, 0) = 0 THEN 'bad_price'
    WHEN coalesce(length(name), 0) < 3 THEN 'bad_name'
    WHEN coalesce(length(description), 0) < 10 THEN 'bad_description'
END
