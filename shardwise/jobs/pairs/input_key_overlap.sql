-- For every two input paths, the keys in both and in only one.
WITH members AS (
    SELECT DISTINCT input_path, k FROM text_pairs
),
sizes AS (
    SELECT input_path, count(*) AS n FROM members GROUP BY input_path
),
shared AS (
    SELECT a.input_path AS one, b.input_path AS other, count(*) AS n
    FROM members a JOIN members b ON a.k IS NOT DISTINCT FROM b.k GROUP BY ALL
)
SELECT a.input_path AS path_a, b.input_path AS path_b, coalesce(shared.n, 0) AS n_both,
       a.n - n_both AS n_only_a, b.n - n_both AS n_only_b
FROM sizes a
JOIN sizes b ON a.input_path < b.input_path
LEFT JOIN shared ON shared.one = a.input_path AND shared.other = b.input_path
