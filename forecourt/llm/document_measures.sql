-- The measures of every document, and whether it fails a base rule.
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF line ~ '.*[^\x20\x09-\x0D].*'] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
