-- Word counts in four shards by the default hash rule, each sorted by word.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
),
placed AS (
    SELECT word, count(*) AS cnt, (list_reduce(
        list_transform(regexp_extract_all(hex(word), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda state, byte: (state * 31 + if(byte > 127, byte - 256, byte)) & 2147483647,
        1::BIGINT
    ) % 4)::INT AS shard
    FROM tokens GROUP BY word
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY word) AS pos FROM placed
