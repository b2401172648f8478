-- Per delivered file, its lines and those that are invalid, misplaced or out of order.
WITH parsed AS (
    SELECT DISTINCT *, nullif(regexp_extract(line, '(?s)^(.+),[0-9]{1,12}$', 1), '') AS word
    FROM tally_lines
),
checked AS (
    SELECT *, lag(word IGNORE NULLS) OVER file AS previous, list_reduce(
        list_transform(regexp_extract_all(hex(word), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda state, byte: (state * 31 + if(byte > 127, byte - 256, byte)) & 2147483647,
        1::BIGINT
    ) AS hashed
    FROM parsed WINDOW file AS (PARTITION BY batch_id, producer, shard ORDER BY byte_offset)
)
SELECT batch_id, producer, shard, count(*) AS n_lines, count(*) - count(word) AS n_invalid,
       count(word) FILTER (n_shards < 1 OR hashed % greatest(n_shards, 1) <> shard) AS n_misplaced,
       count(*) FILTER (word <= previous) AS n_unordered
FROM checked GROUP BY batch_id, producer, shard
