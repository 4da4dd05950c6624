-- Per document, the counts that need no other document, and whether they fail it.
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), word AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM word
), repeated AS (
    SELECT doc_id, place FROM ahead WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
