-- The description in the info card $1.
SELECT arg_min(found, parent) FROM {{texts_in($1)}} WHERE member = 'description' AND path LIKE '$.%'
