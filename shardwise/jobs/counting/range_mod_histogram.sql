-- The integers up to 100, and up to the table's row count, counted by remainder.
WITH ends AS (
    SELECT 100::BIGINT AS last_number UNION SELECT count(*) FROM number_pairs
),
numbers AS (
    SELECT last_number, unnest(generate_series(1, last_number)) AS x FROM ends
)
SELECT last_number, (x % 10)::INT AS bucket, count(*) AS cnt FROM numbers GROUP BY ALL
