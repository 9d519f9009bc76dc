-- The colour names and size names of the card $1.
struct_pack(
    colors := list_filter(
        coalesce([{{json_label(c -> 'name')}} FOR c IN json_extract($1, '$.colors[*]')], []),
        lambda label: label IS NOT NULL
    ),
    sizes := list_filter(
        coalesce([
            coalesce({{json_label(s -> 'name')}}, {{json_label(s -> 'origName')}})
            FOR s IN json_extract($1, '$.sizes[*]')
        ], []),
        lambda label: label IS NOT NULL
    )
)
