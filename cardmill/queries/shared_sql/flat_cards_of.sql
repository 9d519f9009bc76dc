-- The rows of $1, which have nm_id and card_api, with the card's fields as it states them.
SELECT *,
    card IS NOT NULL AS has_card,
    coalesce({{json_integer(card -> 'id')}}, nm_id) AS id,
    {{json_label(card -> 'name')}} AS name,
    {{json_label(card -> 'brand')}} AS brand,
    {{json_label(card -> 'supplier')}} AS supplier,
    {{json_integer(card -> 'priceU')}} AS price,
    {{json_integer(card -> 'salePriceU')}} AS sale_price,
    coalesce(
        nullif({{json_number(card -> 'reviewRating')}}, 0), {{json_number(card -> 'rating')}}
    ) AS rating,
    {{json_integer(card -> 'feedbacks')}} AS feedbacks,
    {{json_integer(card -> 'subjectId')}} AS category_id,
    {{json_integer(card -> 'subjectParentId')}} AS category_parent_id,
    {{json_integer(card -> 'root')}} AS root,
    {{json_integer(card -> 'kindId')}} AS kind_id
FROM (SELECT *, {{card_in(card_api)}} AS card FROM $1)
