WITH entries AS (
    SELECT file_path, entry.key AS json_key,
           CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                           WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                           ELSE lower(entry.type) END AS json_type
    FROM (${raw_records}), json_each(object) AS entry
    WHERE feed = 'log'
)
SELECT json_key, json_type, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(file_path) AS first_file,
       json_key IN (SELECT json_path[4:-3] FROM log_jsonpaths) AS mapped
FROM entries
GROUP BY json_key, json_type
