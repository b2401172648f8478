-- Each log line once, with its typed fields or its first fault.
WITH split AS (
    SELECT DISTINCT log_id, byte_offset, line, string_split(line, chr(9)) AS fields FROM log_lines
),
judged AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 5 THEN 'fields'
        WHEN fields[1] NOT SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'
            OR try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'time'
        WHEN fields[2] = '' THEN 'visitor'
        WHEN fields[3] = '' THEN 'url'
        WHEN fields[4] NOT SIMILAR TO '\d{3}' THEN 'status'
        WHEN fields[5] NOT SIMILAR TO '\d{1,12}|-' THEN 'size'
    END AS reason
    FROM split
)
SELECT log_id, byte_offset, line, try_strptime(valid[1], '%Y-%m-%dT%H:%M:%SZ') AS request_time,
       valid[2] AS visitor, valid[3] AS url, valid[4]::INT AS status,
       try_cast(nullif(valid[5], '-') AS BIGINT) AS n_bytes, reason
FROM (SELECT *, if(reason IS NULL, fields, NULL) AS valid FROM judged)
