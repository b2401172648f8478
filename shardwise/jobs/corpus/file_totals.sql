-- The lines, words, bytes and longest line of each file.
SELECT file_id, count(*) AS n_lines,
       sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+')))::BIGINT AS n_words,
       sum(strlen(line))::BIGINT AS n_bytes, max(strlen(line)) AS longest_line
FROM (SELECT file_id, coalesce(line, '') AS line FROM corpus_lines) GROUP BY file_id
