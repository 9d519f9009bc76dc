-- The members of the JSON text $1 that hold text. Parents are numbered in document order.
SELECT node.key AS member, node.value ->> '$' AS found, node.fullkey AS path, node.parent
FROM json_tree({{parsed($1)}}) AS node
WHERE node.type = 'VARCHAR' AND {{stripped(node.value ->> '$')}} <> ''
