-- uses: file_lines
SELECT file_id, [lower(trim(field, ' ')) FOR field IN fields] AS header FROM file_lines WHERE line = 1
