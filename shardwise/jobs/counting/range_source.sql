-- The integers from 1 to the table's row count, in ten slices, each with the rows under that key.
WITH slices AS (
    SELECT count(*) AS n, unnest(range(10)) AS slice FROM number_pairs
), every_key AS (
    SELECT unnest(generate_series(n * slice // 10 + 1, n * (slice + 1) // 10)) AS x, slice::INT AS shard
    FROM slices
)
SELECT x, shard, count(k) AS cnt FROM every_key LEFT JOIN number_pairs ON k = x GROUP BY ALL
