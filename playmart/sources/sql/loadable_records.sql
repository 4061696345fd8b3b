SELECT feed, file_path, line_no, map(list(name ORDER BY name), list(text ORDER BY name)) AS v
FROM (${raw_values})
GROUP BY feed, file_path, line_no
HAVING bool_and(fits)
