-- The product id in the text $1.
CASE WHEN NOT regexp_full_match({{stripped($1)}}, '0+')
    THEN try_cast(regexp_extract($1, '[0-9]+') AS BIGINT)
END
