WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
  SELECT doc_id, place, array_to_string(list(word) OVER ahead, ' ') AS passage
  FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
  QUALIFY count(*) OVER ahead = 50
), repeated AS (
  SELECT doc_id, place, true AS repeats FROM windows
  QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
  SELECT doc_id, place, word,
         count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
  FROM placed LEFT JOIN repeated USING (doc_id, place)
), runs AS (
  SELECT doc_id, {'start_word': min(place), 'end_word': max(place) + 1} AS span
  FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
        FROM judged WHERE removed)
  GROUP BY doc_id, run
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
       coalesce((SELECT list(span ORDER BY span) FROM runs WHERE runs.doc_id = split.doc_id), []) AS repeats
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
