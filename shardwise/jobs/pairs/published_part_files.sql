-- The text of each of the 32 shards of both counts, measured and digested.
WITH counts AS (
    SELECT 'keys' AS job_name, k, count(*) AS cnt FROM number_pairs WHERE k IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'remainders', k % 10, count(*) FROM number_pairs WHERE k IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT job_name, (k & 2147483647) % 32 AS shard, count(*) AS n_lines,
           string_agg(k || chr(9) || cnt || chr(10), '' ORDER BY k) AS content
    FROM counts GROUP BY ALL
), files AS (
    SELECT job_name, suffix, unnest(range(32)) AS shard
    FROM (VALUES ('keys', '.deflate'), ('remainders', '')) AS jobs(job_name, suffix)
)
SELECT job_name, printf('part-r-%05d', shard) || suffix AS file_name, ifnull(n_lines, 0) AS n_lines,
       strlen(ifnull(content, '')) AS n_bytes, sha256(ifnull(content, '')) AS sha256
FROM files LEFT JOIN filled USING (job_name, shard)
