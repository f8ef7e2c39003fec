WITH words AS MATERIALIZED (FROM ${document_words}), windows AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS phrase
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= n_words - 4
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) steps(step)
    GROUP BY doc_id
), sizes AS (
    SELECT doc_id, count(*) AS counted, sum(length(word))::BIGINT AS chars FROM words GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copied
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, coalesce(counted, 0) AS n_words, coalesce(chars, 0) AS word_chars,
    coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols,
    coalesce(copied, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
