-- Repeated words of at least 8 characters; those of at least 12 lie in shard 1.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
)
SELECT word, count(*) AS cnt, (length(word) >= 12)::INT AS shard
FROM tokens WHERE length(word) >= 8 GROUP BY word HAVING count(*) >= 2
