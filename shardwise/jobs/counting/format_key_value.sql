-- Each word and its count as one unquoted line.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
)
SELECT word || ',' || count(*) AS line FROM tokens GROUP BY word
