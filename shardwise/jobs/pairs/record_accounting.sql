-- The fate of each record per input path, and of each key's sum.
WITH sums AS (
    SELECT sum(v) AS total, count(*) AS n FROM text_pairs
    WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY k
), events AS (
    SELECT 'map:' || input_path AS counter_group, 1 AS amount,
           unnest(['read', CASE WHEN k IS NULL THEN 'no_key' WHEN v IS NULL THEN 'no_value'
                                ELSE 'emitted' END]) AS counter_name
    FROM text_pairs
    UNION ALL
    SELECT 'reduce', unnest([1, n, 1]), unnest(['keys', 'values', if(total = 0, 'dropped', 'written')])
    FROM sums
)
SELECT counter_group, counter_name, sum(amount)::BIGINT AS total FROM events GROUP BY ALL
