"""DuckDB reference queries for the text jobs that can be expressed in SQL. Each constant is named after its job."""

RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
),
signals AS (
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals, len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '([.]{3}|…)\r? *$')]) AS n_cut_lines
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines <= n_lines AND 2 * greatest(n_capitals, n_digits) <= word_chars
        AND 10 * n_bullet_lines <= 9 * n_lines AND (n_cut_lines <= 1 OR 10 * n_cut_lines <= 3 * n_lines) AS kept
FROM signals"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
windows AS (
    SELECT doc_id, number, lead(number, 2) OVER in_text AS last_number,
        [bare, lead(bare, 1) OVER in_text, lead(bare, 2) OVER in_text] AS content
    FROM lines WHERE bare != ''
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number, true AS gone
    FROM (
        FROM windows WHERE last_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
    )
),
edited AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(gone) AS n
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, edited.text, coalesce(n, 0) AS n_removed_lines FROM documents LEFT JOIN edited USING (doc_id)"""
