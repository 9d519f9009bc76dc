WITH texts AS (
    SELECT id, {{terms_of(concat_ws(chr(10), name, brand, supplier, description))}} AS terms
    FROM products
)
SELECT term, id,
    count(*) AS term_count,
    min(place)::INTEGER AS first_position,
    count(*) OVER (PARTITION BY term) AS doc_count
FROM (SELECT id, unnest(terms) AS term, unnest(range(len(terms))) AS place FROM texts)
GROUP BY term, id
