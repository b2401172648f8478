-- The ascending list of each node's targets, with nulls and repeats.
SELECT src, count(*) AS n_values, list(dst ORDER BY dst NULLS FIRST) AS targets
FROM link_pairs GROUP BY src
