WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words
), starts AS (
    SELECT doc_id, word, word_no, word_no + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT doc_id, word, word_no, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
