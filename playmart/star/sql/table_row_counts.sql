SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
UNION ALL SELECT 'songplays', count(*) FROM (${songplay_facts})
UNION ALL SELECT 'users', count(*) FROM (${user_rows})
UNION ALL SELECT 'songs', count(*) FROM (${song_rows})
UNION ALL SELECT 'artists', count(*) FROM (${artist_rows})
UNION ALL SELECT 'time', count(*) FROM (${time_rows})
