WITH events AS (
    FROM (${loaded_events}) UNION ALL BY NAME SELECT * EXCLUDE (batch_date) FROM (${all_events})
), songs AS (FROM (${loaded_songs}) UNION ALL BY NAME FROM staging_songs)
FROM (
    WITH staging_events AS (FROM events), staging_songs AS (FROM songs)
    SELECT *,
           (SELECT count(*) FROM (${user_rows}) WHERE user_id = f.user_id) AS user_rows,
           (SELECT count(*) FROM (${song_rows}) WHERE song_id = f.song_id) AS song_rows,
           (SELECT count(*) FROM (${artist_rows}) WHERE artist_id = f.artist_id) AS artist_rows,
           (SELECT count(*) FROM (${time_rows}) WHERE start_time = f.start_time) AS time_rows
    FROM (${songplay_facts}) AS f
)
