-- The distribution of word lengths in each folder.
WITH tokens AS (
    SELECT folder, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM corpus_lines LEFT JOIN corpus_files USING (file_id)
)
SELECT folder, count(*) AS n_words, avg(length(word)) AS mean_length,
       stddev_pop(length(word)) AS stddev_length,
       quantile_disc(length(word), 0.5)::INT AS median_length, max(length(word))::INT AS max_length
FROM tokens GROUP BY folder
