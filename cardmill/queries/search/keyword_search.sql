WITH postings AS (
    SELECT *,
        (SELECT count(*) FROM products) AS documents,
        sum(term_count) OVER (PARTITION BY id) / sum(term_count) OVER () AS share_of_terms
    FROM {{index_term_postings}}
), scores AS (
    SELECT selector_id, id, sum(
        ln(1 + (documents - doc_count + 0.5) / (doc_count + 0.5)) * term_count * 2.2
            / (term_count + 1.2 * (0.25 + 0.75 * share_of_terms * documents))
    ) AS score
    FROM (SELECT DISTINCT selector_id, unnest({{terms_of(name)}}) AS term FROM category_selectors)
    JOIN postings USING (term)
    GROUP BY selector_id, id
)
SELECT selector_id,
    (row_number() OVER (PARTITION BY selector_id ORDER BY round(score, 6) DESC, id))::INTEGER
        AS place,
    id,
    score
FROM scores
QUALIFY place <= 10
