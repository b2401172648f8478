-- The load and the top key of each shard, for 4, 7 and 64 shards.
WITH counts AS (
    SELECT k, count(*) AS cnt, unnest([4, 7, 64]) AS n_shards, list_reduce(
        list_transform(regexp_extract_all(hex(k), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda state, byte: (state * 31 + if(byte > 127, byte - 256, byte)) & 2147483647,
        1::BIGINT
    ) AS hashed
    FROM text_pairs GROUP BY k
)
SELECT n_shards, coalesce(hashed % n_shards, 0)::INT AS shard, sum(cnt)::BIGINT AS n_records,
       count(*) AS n_keys, first(k ORDER BY cnt DESC, k NULLS FIRST) AS top_key,
       max(cnt) AS top_records
FROM counts GROUP BY n_shards, shard
