-- Each producer's counts over all its batches.
WITH parsed AS (
    SELECT DISTINCT *, nullif(regexp_extract(line, '(?s)^(.+),[0-9]{1,12}$', 1), '') AS word,
           try_cast(regexp_extract(line, '[0-9]+$') AS BIGINT) AS cnt
    FROM tally_lines
)
SELECT producer, word, sum(cnt)::BIGINT AS total, count(DISTINCT batch_id) AS n_batches
FROM parsed WHERE word IS NOT NULL GROUP BY producer, word
