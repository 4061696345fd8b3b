WITH sizes AS (
    SELECT name AS key_column, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS('start_time|user_id|song_id|artist_id|session_id')::VARCHAR
                   FROM (${songplay_facts})) ON COLUMNS(*))
    GROUP BY name, value
)
SELECT key_column, count(*) AS key_count, max(n) AS max_rows,
       list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows, max(n) / sum(n) AS top_share
FROM sizes
GROUP BY key_column
