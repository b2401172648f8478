-- Each record with its place in its key's history and the key's balance by then.
SELECT k, row_number() OVER history AS seq, written_at, pair_id, v,
       (sum(coalesce(v, 0)) OVER history)::BIGINT AS balance
FROM text_pairs
WINDOW history AS (
    PARTITION BY k ORDER BY written_at NULLS FIRST, pair_id, v NULLS FIRST ROWS UNBOUNDED PRECEDING
)
