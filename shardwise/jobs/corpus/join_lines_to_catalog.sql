-- Lines and catalog matched by file, keeping the unmatched rows of both.
SELECT file_id, byte_offset, line, folder, file_name,
       CASE WHEN folder IS NULL THEN 'lines' WHEN byte_offset IS NULL THEN 'catalog' ELSE 'both' END
           AS found_in
FROM corpus_lines FULL JOIN corpus_files USING (file_id)
