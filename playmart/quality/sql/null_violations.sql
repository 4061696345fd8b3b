WITH cells AS (
    SELECT 'songplays' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (location, user_agent)) IS NULL
                   FROM (${offered_songplays})) ON COLUMNS(*))
    UNION ALL
    SELECT 'songs', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM (${offered_songs})) ON COLUMNS(*))
    UNION ALL SELECT 'users', 'user_id', user_id IS NULL FROM (${user_rows})
    UNION ALL SELECT 'artists', 'artist_id', artist_id IS NULL FROM (${artist_rows})
    UNION ALL
    SELECT 'time', 'start_time', start_time IS NULL
    FROM (SELECT DISTINCT start_time FROM (${offered_songplays}))
),
required (table_name, name) AS (
    SELECT 'songplays',
           unnest(['start_time', 'user_id', 'level', 'song_id', 'artist_id', 'session_id'])
    UNION ALL SELECT 'songs', unnest(['song_id', 'title', 'artist_id', 'year', 'duration'])
    UNION ALL VALUES ('users', 'user_id'), ('artists', 'artist_id'), ('time', 'start_time')
)
SELECT table_name, name AS column_name, count(value) AS checked_rows,
       count(*) FILTER (value) AS violations
FROM required LEFT JOIN cells USING (table_name, name)
GROUP BY table_name, name
