SELECT line_id, id,
    coalesce(fault, if(line_id = max(line_id) OVER (PARTITION BY id, fault), 'kept', 'superseded'))
        AS verdict
FROM {{gated_feed}}
