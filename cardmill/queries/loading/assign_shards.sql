SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS position, position % 10 AS shard
FROM (SELECT DISTINCT record_id, id FROM {{quality_gate}})
