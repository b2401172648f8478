-- The words of each batch that the old and the new producer counted differently.
WITH parsed AS (
    SELECT DISTINCT *, nullif(regexp_extract(line, '(?s)^(.+),[0-9]{1,12}$', 1), '') AS word,
           try_cast(regexp_extract(line, '[0-9]+$') AS BIGINT) AS cnt
    FROM tally_lines
),
sides AS (
    SELECT batch_id, word, (sum(cnt) FILTER (producer = 'old'))::BIGINT AS old_cnt,
           (sum(cnt) FILTER (producer = 'new'))::BIGINT AS new_cnt
    FROM parsed WHERE word IS NOT NULL GROUP BY batch_id, word
)
SELECT *, CASE WHEN new_cnt IS NULL THEN 'only_old' WHEN old_cnt IS NULL THEN 'only_new'
               ELSE 'changed' END AS verdict
FROM sides WHERE old_cnt IS DISTINCT FROM new_cnt
