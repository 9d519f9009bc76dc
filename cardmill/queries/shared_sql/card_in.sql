-- The first object under data.products in the JSON text $1.
list_filter(
    json_extract({{parsed($1)}}, '$.data.products[*]'), lambda entry: json_type(entry) = 'OBJECT'
)[1]
