-- Each word's frequency in a file times the log of its rarity among files.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
),
counts AS (
    SELECT file_id, word, count(*) AS cnt FROM tokens GROUP BY file_id, word
)
SELECT file_id, word, cnt, count(*) OVER (PARTITION BY word) AS n_files,
       cnt / sum(cnt) OVER (PARTITION BY file_id)
           * ln((SELECT count(DISTINCT file_id) FROM counts) / n_files) AS score
FROM counts
