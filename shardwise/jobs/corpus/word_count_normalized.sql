-- Word counts without case, outer punctuation and stop words.
-- DuckDB lower-cases letter by letter, so dotted capital I and final sigma are handled first.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS form FROM corpus_lines
),
trimmed AS (
    SELECT form, regexp_replace(form, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS bare FROM tokens
),
lowered AS (
    SELECT form, lower(regexp_replace(
        replace(bare, chr(304), 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ(\PL|$)', '\1ς\2', 'g'
    )) AS word
    FROM trimmed
)
SELECT word, count(*) AS cnt, count(DISTINCT form) AS n_forms
FROM lowered ANTI JOIN side_terms ON list_name = 'stop' AND term = word
WHERE word <> '' GROUP BY word
