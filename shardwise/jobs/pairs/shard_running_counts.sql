-- The rows per key with a running count in each of four shards, and one trailer per shard.
WITH counts AS (
    SELECT coalesce((k & 2147483647) % 4, 0)::INT AS shard, k, count(*) AS cnt
    FROM number_pairs GROUP BY k
)
SELECT shard, 'key' AS kind, k, cnt,
       sum(cnt) OVER (PARTITION BY shard ORDER BY k NULLS FIRST)::BIGINT AS running_cnt
FROM counts
UNION ALL
SELECT shard, 'end', NULL, count(*), sum(cnt)::BIGINT FROM counts GROUP BY shard
