-- The text $1 as an optionally signed and padded integer.
try_cast(regexp_extract({{stripped($1)}}, '^[+-]?[0-9]+$') AS BIGINT)
