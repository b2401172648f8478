-- The strings that look like ticket numbers, ranked by frequency.
WITH matches AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[A-Z]{2,3}-[0-9]+')) AS found FROM corpus_lines
)
SELECT found, count(*) AS cnt, count(DISTINCT file_id) AS n_files,
       row_number() OVER (ORDER BY count(*) DESC, found) AS place
FROM matches GROUP BY found
