-- The occurrences of each side list's terms in each file.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
)
SELECT file_id, list_name, count(*) AS n_hits, count(DISTINCT word) AS n_terms
FROM tokens JOIN (SELECT DISTINCT * FROM side_terms) ON word = term
GROUP BY file_id, list_name
