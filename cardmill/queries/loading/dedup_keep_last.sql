SELECT *
FROM {{quality_gate}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1
