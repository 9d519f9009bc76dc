-- The search terms of the text $1.
regexp_extract_all(lower(regexp_replace($1, '<[A-Za-z/!][^>]*>', ' ', 'g')), '[\pL0-9]+')
