-- Word counts with the number of weekly loads that hold each word, and the first of them.
WITH tokens AS (
    SELECT date_trunc('week', arrived_at)::DATE AS week,
           unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM corpus_lines LEFT JOIN corpus_files USING (file_id)
),
loads AS (
    SELECT week, word, count(*) AS cnt FROM tokens GROUP BY week, word
)
SELECT word, sum(cnt)::BIGINT AS cnt, count(*) AS n_loads, min(week) AS first_week
FROM loads GROUP BY word
