-- The JSON value $1 if it is an integer or a string of digits.
CASE WHEN regexp_full_match($1::VARCHAR, '-?[0-9]+|"[0-9]+"')
    THEN try_cast($1 ->> '$' AS BIGINT)
END
