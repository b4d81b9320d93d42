-- Each document's counts, and whether it passes every quality rule. The order of the rules does not matter here.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM places WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * len([word FOR word IN words IF regexp_full_match(word, '\P{L}*\p{Lu}\P{Ll}+')]) <= n_words
           AND 5 * len([word FOR word IN words IF regexp_full_match(word, '\P{L}+')]) <= 2 * n_words
           AND length(array_to_string(lines, '')) <= 2 * length(array_to_string(list_distinct(lines), '')) AS kept
FROM split LEFT JOIN covered USING (row_no)
