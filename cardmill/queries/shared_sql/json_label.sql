-- The JSON value $1 as a name: a stripped string that is not blank, or an integer's digits.
CASE WHEN json_type($1) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    THEN nullif({{stripped($1 ->> '$')}}, '')
END
