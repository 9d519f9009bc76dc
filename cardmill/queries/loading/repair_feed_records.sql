WITH stored AS (
    SELECT line_id, id AS nm_id, price AS stated_price, description AS stated_description,
        (record -> '$.sources.card_api')::VARCHAR AS card_api,
        (record -> '$.sources.info_card_json')::VARCHAR AS info_card_json,
        (record -> '$.sources.content_v2')::VARCHAR AS content_v2
    FROM {{gated_feed}}
), recovered AS (
    SELECT *,
        coalesce({{info_text_in(info_card_json)}}, {{content_text_in(content_v2)}}.found) AS text
    FROM {{priced_cards_of(FROM stored)}}
)
SELECT line_id, nm_id AS id,
    coalesce(stated_price, recovered.price) AS price,
    coalesce(stated_description, text) AS description,
    stated_price IS NULL AND recovered.price IS NOT NULL AS price_repaired,
    stated_description IS NULL AND text IS NOT NULL AS description_repaired
FROM recovered
WHERE price_repaired OR description_repaired
