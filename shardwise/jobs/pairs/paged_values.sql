-- Each key's values, ascending with nulls first, in lists of 100.
WITH numbered AS (
    SELECT k, v, (row_number() OVER (PARTITION BY k ORDER BY v NULLS FIRST) + 99) // 100 AS page_no,
           count(*) OVER (PARTITION BY k) AS n_values
    FROM text_pairs
)
SELECT k, page_no, list(v ORDER BY v NULLS FIRST) AS page_values, n_values FROM numbered GROUP BY ALL
