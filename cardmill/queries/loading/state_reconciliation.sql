WITH state AS (SELECT id, count(*) AS copies FROM loaded_ids WHERE id IS NOT NULL GROUP BY id),
dataset AS (SELECT id::VARCHAR AS id, true AS held FROM products)
SELECT id,
    CASE
        WHEN copies IS NULL THEN 'missing_from_state'
        WHEN held IS NULL THEN 'missing_from_dataset'
        WHEN copies > 1 THEN 'repeated_in_state'
    END AS problem,
    coalesce(copies, 0) AS state_rows
FROM state
FULL JOIN dataset USING (id)
WHERE problem IS NOT NULL
