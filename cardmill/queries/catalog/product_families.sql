WITH RECURSIVE grouped AS (
    SELECT *, if(root > 0, min(id) OVER (PARTITION BY root), id) AS head FROM products
), relistings AS (
    SELECT DISTINCT head, min(head) OVER (PARTITION BY supplier, description) AS other
    FROM grouped
    WHERE supplier IS NOT NULL
), links AS (
    SELECT head, other FROM relistings UNION SELECT other, head FROM relistings
), reached AS (
    SELECT head, head AS origin FROM grouped
    UNION
    SELECT other, origin FROM reached JOIN links USING (head) WHERE origin < other
)
SELECT id, family_id,
    count(*) OVER (PARTITION BY family_id) AS family_size,
    count(DISTINCT root) FILTER (root > 0) OVER (PARTITION BY family_id) AS roots
FROM grouped
JOIN (SELECT head, min(origin) AS family_id FROM reached GROUP BY head) USING (head)
