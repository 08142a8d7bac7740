WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER fifty) AS digest
    FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 50 <= n_words
),
repeated AS (
    SELECT doc_id, place AS start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY digest)
),
kept AS (
    SELECT placed.doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ASOF LEFT JOIN repeated ON placed.doc_id = repeated.doc_id AND place >= start
    WHERE start IS NULL OR place >= start + 50
    GROUP BY placed.doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
