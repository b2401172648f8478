-- The three largest distinct values of each key.
SELECT k, row_number() OVER (PARTITION BY k ORDER BY v DESC)::INT AS place, v, count(*) AS n_times
FROM text_pairs WHERE v IS NOT NULL GROUP BY k, v QUALIFY place <= 3
