-- The rows per key, in four shards by key length, each in byte order.
WITH counts AS (
    SELECT k, count(*) AS cnt, coalesce(strlen(k) % 4, 0)::INT AS shard FROM text_pairs GROUP BY k
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY k NULLS FIRST) AS pos FROM counts
