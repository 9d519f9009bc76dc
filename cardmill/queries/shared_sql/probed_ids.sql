-- The ids that the card source answered, and whether any answer had a product.
SELECT nm_id, bool_or({{card_in(body)}} IS NOT NULL) AS live
FROM {{judged_responses}}
WHERE source = 'card_api' AND outcome = 'ok'
GROUP BY nm_id
