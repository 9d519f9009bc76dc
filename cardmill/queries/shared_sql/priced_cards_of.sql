-- The flat cards of $1, with missing prices filled from the sizes.
SELECT * REPLACE (
    if(complete, price, coalesce(nullif(price, 0), size.price)) AS price,
    if(complete, sale_price, coalesce(nullif(sale_price, 0), size.sale_price)) AS sale_price
)
FROM (
    SELECT *,
        price IS NOT NULL AND sale_price IS NOT NULL AS complete,
        list_filter(
            list_transform(json_extract(card, '$.sizes[*]'), lambda s: {{prices_of_size(s)}}),
            lambda pair: coalesce(pair.price, pair.sale_price) IS NOT NULL
        )[1] AS size
    FROM {{flat_cards_of($1)}}
)
