WITH typical AS (
    SELECT category_id, median(price) AS median_price
    FROM products
    WHERE price > 0
    GROUP BY category_id
    HAVING count(*) >= 5
)
SELECT id, category_id, price, sale_price, median_price,
    CASE
        WHEN price <= 0 THEN 'not_positive'
        WHEN price > 10 * median_price THEN 'too_high'
        WHEN 10 * price::DOUBLE < median_price THEN 'too_low'
        WHEN sale_price > price THEN 'sale_above_price'
    END AS reason
FROM products
LEFT JOIN typical USING (category_id)
WHERE reason IS NOT NULL
