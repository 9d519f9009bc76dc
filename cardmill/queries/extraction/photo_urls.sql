-- The image URLs of a row with id, card and info_card_json.
[
    printf(
        'https://images.example.com/big/new/%d/%d/%d-%d.jpg',
        floor(id / 100000)::BIGINT, floor(id / 1000)::BIGINT, id, k
    )
    FOR k IN generate_series(1, coalesce(
        {{json_integer({{parsed(info_card_json)}} -> '$.media.photo_count')}},
        {{json_integer(card -> 'pics')}},
        0
    ))
]
