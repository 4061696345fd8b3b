WITH answers (section, label, amount) AS (
    SELECT 'users_by_level', * FROM (${users_by_level})
    UNION ALL SELECT 'top_artists', * FROM (${top_artists})
    UNION ALL SELECT 'top_songs', * FROM (${top_songs})
)
SELECT section,
       (row_number() OVER (PARTITION BY section ORDER BY amount DESC, label NULLS LAST))::INT
           AS place,
       label, amount
FROM answers
UNION ALL
SELECT 'row_counts',
       list_position(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists',
                      'time'], table_name),
       table_name, row_count
FROM (${table_row_counts})
