-- The occurrences of all runs of two and three words within a line.
WITH split AS (
    SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM corpus_lines
),
runs AS (
    SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word,
           unnest(words[3:]) AS third_word
    FROM split
),
ngrams AS (
    SELECT 2 AS n, first_word || ' ' || second_word AS ngram FROM runs
    UNION ALL SELECT 3, first_word || ' ' || second_word || ' ' || third_word FROM runs
)
SELECT n, ngram, count(*) AS cnt FROM ngrams WHERE ngram IS NOT NULL GROUP BY n, ngram
