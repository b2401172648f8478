-- The elements of the lists that are there and hold finite numbers only, by position.
WITH judged AS (
    SELECT v, ifnull(len(list_filter(v, lambda x: isfinite(x))) = len(v), false) AS sound
    FROM vector_pairs
), elements AS (
    SELECT unnest(v) AS x, generate_subscripts(v, 1)::INT AS pos FROM judged WHERE sound
)
SELECT pos, count(*) AS n, min(x) AS min_x, max(x) AS max_x,
       (SELECT count(*) FROM judged WHERE NOT sound) AS n_skipped
FROM elements GROUP BY pos
