-- The rows of $1, which have nm_id, with their payloads and product fields.
SELECT *,
    coalesce({{info_text_in(info_card_json)}}, {{content_text_in(content_v2)}}.found) AS description
FROM {{priced_cards_of({{payloads_of($1)}})}}
