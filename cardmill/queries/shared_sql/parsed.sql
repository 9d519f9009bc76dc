-- The text $1 as JSON, or null if it is none.
try_cast(nullif({{stripped($1)}}, '') AS JSON)
