-- The statistics and the hard rules. The verdicts on hosts are left out.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS run
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW later AS (PARTITION BY doc ORDER BY place)
    QUALIFY run IS NOT NULL
), repeats AS (
    SELECT doc, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc, run) > 1),
         range(3) AS steps(step)
    GROUP BY doc
), lined AS (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM docs
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc)
