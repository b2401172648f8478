-- The rows and the sum of each integer key.
SELECT k, count(*) AS cnt, sum(v)::BIGINT AS total FROM number_pairs GROUP BY k
