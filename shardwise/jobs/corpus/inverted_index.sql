-- One numbered posting per word and file that holds it.
WITH tokens AS (
    SELECT file_id, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM corpus_lines
)
SELECT word, file_id, row_number() OVER (PARTITION BY word ORDER BY file_id) AS posting_no,
       count(*) AS cnt, min(byte_offset) AS first_offset
FROM tokens GROUP BY word, file_id
