WITH staging_events AS (${loaded_events}), staging_songs AS (${loaded_songs})
SELECT run_no, table_name, row_count * run_no AS row_count,
       CASE table_name
           WHEN 'songplays' THEN row_count * run_no
           WHEN 'users' THEN (SELECT count(DISTINCT user_id) FROM (${user_rows}))
           WHEN 'songs' THEN (SELECT count(DISTINCT song_id) FROM (${song_rows}))
           WHEN 'artists' THEN (SELECT count(DISTINCT artist_id) FROM (${artist_rows}))
           WHEN 'time' THEN row_count
       END AS distinct_keys
FROM (SELECT unnest([1, 2]) AS run_no, * FROM (${table_row_counts}))
