SELECT started::DATE AS start_date, list(date_diff('millisecond', started, ended)) AS lengths_ms
FROM (${session_summary})
GROUP BY start_date
ORDER BY start_date
