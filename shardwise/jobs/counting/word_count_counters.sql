-- The counters of a word count: lines by state, words, and words by initial.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
),
increments AS (
    SELECT 'lines' AS counter_group, 'read' AS counter_name FROM corpus_lines
    UNION ALL SELECT 'lines', 'missing' FROM corpus_lines WHERE line IS NULL
    UNION ALL SELECT 'lines', 'blank' FROM corpus_lines WHERE line SIMILAR TO '[ \t\n\r\f]*'
    UNION ALL SELECT 'words', 'emitted' FROM tokens
    UNION ALL SELECT 'words', 'distinct' FROM (SELECT DISTINCT word FROM tokens)
    UNION ALL SELECT 'initial', left(word, 1) FROM tokens
)
SELECT counter_group, counter_name, count(*) AS total FROM increments GROUP BY ALL
