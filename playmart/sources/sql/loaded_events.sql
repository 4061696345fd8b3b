SELECT * EXCLUDE (file_path, line_no) FROM (${loaded_log_lines})
