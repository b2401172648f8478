-- Each key's winning write, unless that deletes the key.
SELECT k, v, written_at, pair_id
FROM text_pairs WHERE k IS NOT NULL
QUALIFY v IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY k ORDER BY written_at DESC NULLS LAST, pair_id DESC, v DESC NULLS LAST
)
