-- Each record under the signed remainder of its key.
SELECT k % 10 AS k, v FROM number_pairs
