-- The JSON value $1 if it is a quoted integer, or cut toward zero if it is a number.
CASE WHEN json_type($1) = 'DOUBLE'
    THEN try_cast(trunc(try_cast($1 AS DOUBLE)) AS BIGINT)
    ELSE {{text_integer($1 ->> '$')}}
END
