-- The words at most two places from each word, with their relative frequency.
WITH split AS (
    SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM corpus_lines
),
runs AS (
    SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word,
           unnest(words[3:]) AS third_word
    FROM split
),
pairings AS (
    SELECT first_word AS word, second_word AS neighbour FROM runs
    UNION ALL SELECT second_word, first_word FROM runs
    UNION ALL SELECT first_word, third_word FROM runs
    UNION ALL SELECT third_word, first_word FROM runs
)
SELECT word, neighbour, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY word) AS rel_freq
FROM pairings WHERE word IS NOT NULL AND neighbour IS NOT NULL GROUP BY word, neighbour
