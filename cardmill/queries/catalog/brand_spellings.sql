WITH spellings AS (
    SELECT brand, regexp_replace(lower(brand), '[^\pL0-9]', '', 'g') AS brand_key, count(*) AS uses
    FROM products
    GROUP BY brand
)
SELECT brand, brand_key,
    first(brand) OVER (PARTITION BY brand_key ORDER BY uses DESC, brand) AS canonical,
    uses AS products,
    (sum(uses) OVER (PARTITION BY brand_key))::BIGINT AS key_products
FROM spellings
WHERE brand_key <> ''
