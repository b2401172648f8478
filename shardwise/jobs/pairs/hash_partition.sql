-- Each record with its shard among five: the low 31 bits of its key, modulo 5.
SELECT k, v, coalesce((k & 2147483647) % 5, 0)::INT AS shard FROM number_pairs
