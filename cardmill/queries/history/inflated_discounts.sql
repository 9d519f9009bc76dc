SELECT *, old_sale_price / old_price - sale_price / price AS discount_gain
FROM (
    SELECT id, version, valid_from AS changed_at,
        lag(price) OVER periods AS old_price,
        lag(sale_price) OVER periods AS old_sale_price,
        price,
        sale_price
    FROM {{price_history}}
    WINDOW periods AS (PARTITION BY id ORDER BY version)
)
WHERE old_sale_price BETWEEN 1 AND old_price
    AND sale_price BETWEEN old_sale_price AND price
    AND discount_gain >= 0.05
