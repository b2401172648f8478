-- The rows and the sum of each text key.
SELECT k, count(*) AS cnt, sum(v)::BIGINT AS total FROM text_pairs GROUP BY k
