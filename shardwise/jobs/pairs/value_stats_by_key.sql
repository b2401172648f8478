-- The distribution of the values of each input path and key, with nearest-rank percentiles.
SELECT input_path, k, count(*) AS n, min(v) AS min_v, max(v) AS max_v, avg(v) AS mean_v,
       list(v ORDER BY v)[(count(*) + 1) // 2] AS median_v,
       list(v ORDER BY v)[(95 * count(*) + 99) // 100] AS p95_v
FROM text_pairs WHERE v IS NOT NULL GROUP BY input_path, k
