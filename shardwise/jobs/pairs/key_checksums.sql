-- The exclusive or of each key's values.
SELECT k, bit_xor(v) AS folded FROM number_pairs GROUP BY k
