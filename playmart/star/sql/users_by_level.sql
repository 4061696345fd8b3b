SELECT level, count(level) AS count FROM (${user_rows}) GROUP BY level
