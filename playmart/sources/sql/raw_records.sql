SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
FROM (SELECT 'log' AS feed, file_path, line_no, body FROM log_lines
      UNION ALL
      SELECT 'song', file_path, 1, body FROM song_files)
WHERE regexp_matches(body, '\S')
