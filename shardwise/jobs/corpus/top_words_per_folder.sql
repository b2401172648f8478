-- The twenty most frequent words of each folder.
WITH tokens AS (
    SELECT folder, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM corpus_lines LEFT JOIN corpus_files USING (file_id)
)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS cnt
FROM tokens GROUP BY folder, word QUALIFY place <= 20
