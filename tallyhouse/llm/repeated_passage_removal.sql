WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS content
    FROM words
    QUALIFY place + 34 <= n_words
), repeated AS (
    SELECT doc_id, place AS start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), kept AS (
    SELECT w.doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words w ASOF LEFT JOIN repeated r ON w.doc_id = r.doc_id AND w.place >= r.start
    WHERE r.start IS NULL OR w.place > r.start + 34
    GROUP BY w.doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
