-- The hits, visitors, errors and bytes of each day and url path.
WITH split AS (
    SELECT DISTINCT log_id, byte_offset, line, string_split(line, chr(9)) AS fields FROM log_lines
),
requests AS (
    SELECT try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ') AS moment, fields[2] AS visitor, fields
    FROM split
    WHERE moment IS NOT NULL AND line SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\t[^\t]+\t[^\t]+\t\d{3}\t(\d{1,12}|-)'
)
SELECT moment::DATE AS log_day, split_part(fields[3], '?', 1) AS path, count(*) AS hits,
       count(DISTINCT visitor) AS n_visitors, count(*) FILTER (fields[4] >= '400') AS n_errors,
       sum(replace(fields[5], '-', '0')::BIGINT)::BIGINT AS n_bytes
FROM requests GROUP BY log_day, path
