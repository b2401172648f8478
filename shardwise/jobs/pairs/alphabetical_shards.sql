-- Each record with the stretch of the alphabet that its key falls in.
SELECT pair_id, k, v, len(list_filter(['A', 'a', 'k', 't'], lambda low: low <= k))::INT AS shard
FROM text_pairs
