-- Words by descending frequency, with the share of the corpus covered so far.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
),
counts AS (
    SELECT word, count(*) AS cnt FROM tokens GROUP BY word
)
SELECT word, cnt, row_number() OVER ranking AS place,
       sum(cnt) OVER ranking / sum(cnt) OVER () AS coverage
FROM counts WINDOW ranking AS (ORDER BY cnt DESC, word)
