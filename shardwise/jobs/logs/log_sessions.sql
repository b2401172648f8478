-- Each visitor's runs of requests without a pause of more than thirty minutes.
WITH split AS (
    SELECT DISTINCT log_id, byte_offset, line, string_split(line, chr(9)) AS fields FROM log_lines
),
requests AS (
    SELECT try_strptime(fields[1], '%Y-%m-%dT%H:%M:%SZ') AS moment, fields[2] AS visitor, fields
    FROM split
    WHERE moment IS NOT NULL AND line SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\t[^\t]+\t[^\t]+\t\d{3}\t(\d{1,12}|-)'
),
paused AS (
    SELECT *, epoch(moment - lag(moment) OVER (PARTITION BY visitor ORDER BY moment)) AS pause
    FROM requests
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER history AS session_no
    FROM paused WINDOW history AS (PARTITION BY visitor ORDER BY moment)
)
SELECT visitor, session_no, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS hits
FROM numbered GROUP BY visitor, session_no
