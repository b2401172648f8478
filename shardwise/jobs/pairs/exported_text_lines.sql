-- The lines that records give when written unquoted, with a tab or a bar between the fields.
WITH records AS (
    SELECT k, v FROM text_pairs WHERE k IS NOT NULL OR v IS NOT NULL
),
written AS (
    SELECT 'default' AS variant, concat_ws(chr(9), k, v) || chr(10) AS text FROM records
    UNION ALL SELECT 'bar_gzip', concat_ws('|', k, v) || chr(10) FROM records
)
SELECT variant, unnest(regexp_split_to_array(text, '\r\n|\r|\n')[:-2]) AS line FROM written
