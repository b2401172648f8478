-- The rows of each input path.
SELECT input_path AS k, count(*) AS cnt FROM text_pairs GROUP BY input_path
