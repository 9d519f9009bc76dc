-- The text $1 without tags, and with single spaces between its words.
trim(regexp_replace(regexp_replace($1, '<[A-Za-z/!][^>]*>', ' ', 'g'), '[\t-\r\x85\pZ]+', ' ', 'g'))
