-- Each place where the words of a saying follow one another in a line.
WITH phrases AS (
    SELECT regexp_extract_all(term, '[^ \t\n\r\f]+') AS wanted
    FROM side_terms WHERE list_name = 'sayings'
),
split AS (
    SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words
    FROM corpus_lines
),
places AS (
    SELECT *, generate_subscripts(words, 1) AS pos FROM split
)
SELECT DISTINCT array_to_string(wanted, ' ') AS phrase, file_id, byte_offset, pos::INT AS pos
FROM places JOIN phrases ON words[pos] = wanted[1]
WHERE words[pos:pos + len(wanted) - 1] = wanted
