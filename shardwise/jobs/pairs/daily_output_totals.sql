-- The records, keys and sum of each day.
SELECT coalesce(strftime(written_at, '%Y-%m-%d'), 'undated') AS output_name, count(*) AS n_records,
       count(DISTINCT [k]) AS n_keys, sum(v)::BIGINT AS total
FROM text_pairs GROUP BY output_name
