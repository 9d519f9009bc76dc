-- $1 without Unicode white space at either end.
regexp_replace($1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
