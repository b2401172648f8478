-- The likeliest topic of each unlabelled file, by naive Bayes with add-one smoothing.
WITH tokens AS (
    SELECT file_id, topic, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM corpus_lines LEFT JOIN corpus_files USING (file_id)
),
trained AS (
    SELECT topic, word, count(*) AS seen FROM tokens WHERE topic IS NOT NULL GROUP BY topic, word
),
topics AS (
    SELECT topic, ln(count(DISTINCT file_id) / sum(count(DISTINCT file_id)) OVER ()) AS log_prior,
           count(*) + (SELECT count(DISTINCT word) FROM trained) AS smoothed
    FROM tokens WHERE topic IS NOT NULL GROUP BY topic
),
candidates AS (
    SELECT file_id, word, count(*) FILTER (word IN (SELECT word FROM trained)) AS cnt,
           unnest((SELECT list(topic) FROM topics)) AS topic
    FROM tokens WHERE tokens.topic IS NULL GROUP BY file_id, word
),
scores AS (
    SELECT file_id, topic,
           log_prior + fsum(cnt * ln((coalesce(seen, 0) + 1) / smoothed)) AS log_score
    FROM candidates JOIN topics USING (topic) LEFT JOIN trained USING (topic, word)
    GROUP BY file_id, topic, log_prior
)
SELECT * FROM scores
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY round(log_score, 9) DESC, topic) = 1
