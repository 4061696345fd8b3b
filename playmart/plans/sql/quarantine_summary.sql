WITH staging_events AS (${loaded_events}), staging_songs AS (${loaded_songs}),
first_missing (table_name, column_name) AS (
    SELECT 'songplays',
           CASE WHEN start_time IS NULL THEN 'start_time' WHEN user_id IS NULL THEN 'user_id'
                WHEN level IS NULL THEN 'level' WHEN song_id IS NULL THEN 'song_id'
                WHEN artist_id IS NULL THEN 'artist_id' WHEN session_id IS NULL THEN 'session_id'
           END
    FROM (${offered_songplays})
    UNION ALL
    SELECT 'songs',
           CASE WHEN title IS NULL THEN 'title' WHEN artist_id IS NULL THEN 'artist_id'
                WHEN year IS NULL THEN 'year' WHEN duration IS NULL THEN 'duration' END
    FROM (${offered_songs})
)
SELECT table_name, 'missing_value' AS reason, column_name, count(*) AS row_count
FROM first_missing
WHERE column_name IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT if(feed = 'log', 'staging_events', 'staging_songs'), reason, column_name, count(*)
FROM (${load_errors})
GROUP BY ALL
