-- Values counted by their signed remainder modulo 10.
SELECT v % 10 AS bucket, count(*) AS cnt FROM number_pairs GROUP BY bucket
