-- The parameters of every logged url.
WITH urls AS (
    SELECT log_id, byte_offset, string_split(line, chr(9))[3] AS url FROM log_lines
),
queries AS (
    SELECT log_id, byte_offset, regexp_extract_all(url[strpos(url, '?') + 1:], '[^&]+') AS pieces
    FROM urls WHERE contains(url, '?')
)
SELECT log_id, byte_offset, pos::INT AS pos, split_part(piece, '=', 1) AS param_name,
       if(contains(piece, '='), piece[strpos(piece, '=') + 1:], NULL) AS param_value
FROM (SELECT *, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS piece FROM queries)
