SELECT file_path, count(*) AS line_count, count(reason) AS rejected_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line,
       if(count(reason) = 0, 'loaded', 'failed') AS outcome,
       if(count(reason) = 0, count(*) FILTER (regexp_matches(l.body, '\S')), 0) AS stored_rows
FROM log_lines l
LEFT JOIN (SELECT * FROM (${load_errors}) WHERE feed = 'log') USING (file_path, line_no)
GROUP BY file_path
