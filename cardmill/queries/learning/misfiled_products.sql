WITH usable AS (
    SELECT id, category_id, embedding::DOUBLE[] AS vector
    FROM products
    JOIN product_vectors USING (id)
    WHERE len(embedding) = 32
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), coordinates AS (
    SELECT category_id, unnest(range(32)) AS axis,
        unnest(vector) / sqrt(list_dot_product(vector, vector)) AS x
    FROM usable
), centres AS (
    SELECT category_id, list(x ORDER BY axis) AS centre
    FROM (SELECT category_id, axis, avg(x) AS x FROM coordinates GROUP BY ALL HAVING count(*) >= 5)
    WHERE category_id IS NOT NULL
    GROUP BY category_id
    HAVING max(abs(x)) > 1e-12
), compared AS (
    SELECT id, usable.category_id,
        (
            SELECT list_cosine_similarity(vector, centre)
            FROM centres
            WHERE centres.category_id = usable.category_id
        ) AS own_similarity,
        (
            SELECT min(struct_pack(negated := -list_cosine_similarity(vector, centre), category_id))
            FROM centres
        ) AS best
    FROM usable
)
SELECT id, category_id, own_similarity,
    best.category_id AS best_category_id,
    -best.negated AS best_similarity,
    coalesce(best_similarity - own_similarity > 0.1, false) AS misfiled
FROM compared
