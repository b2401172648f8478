-- Every word with its line and its place in the line.
WITH split AS (
    SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words
    FROM corpus_lines
)
SELECT file_id, byte_offset, generate_subscripts(words, 1)::INT AS pos, unnest(words) AS word
FROM split
