-- Runs of non-blank lines, told apart by the number of blank lines before them.
WITH lines AS (
    SELECT DISTINCT *, coalesce(line, '') SIMILAR TO '[ \t\n\r\f]*' AS blank FROM corpus_lines
),
runs AS (
    SELECT *, sum(blank::INT) OVER (PARTITION BY file_id ORDER BY byte_offset) AS blanks FROM lines
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY blanks) AS para_no,
       min(byte_offset) AS byte_offset, count(*) AS n_lines,
       string_agg(line, chr(10) ORDER BY byte_offset) AS paragraph
FROM runs WHERE NOT blank GROUP BY file_id, blanks
