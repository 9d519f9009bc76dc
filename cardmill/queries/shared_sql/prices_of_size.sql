-- The full and the sale price of the size entry $1.
struct_pack(
    price := try_cast(trunc({{json_number($1 -> '$.price.basic')}}) AS BIGINT),
    sale_price := try_cast(trunc(CASE
        WHEN coalesce(($1 -> '$.price.product')::VARCHAR, 'null')
            IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
        THEN {{json_number($1 -> '$.price.total')}}
        ELSE {{json_number($1 -> '$.price.product')}}
    END) AS BIGINT)
)
