-- The JSON value $1 if it is a number, quoted or not.
try_cast(regexp_extract({{stripped($1 ->> '$')}}, '^[-+0-9.eE]+$') AS DOUBLE)
