WITH facts AS (${songplay_facts}), users AS (${user_rows}), songs AS (${song_rows}),
     artists AS (${artist_rows}), times AS (${time_rows})
SELECT 'pk_songplays' AS constraint_name, 0::BIGINT AS violations
UNION ALL
SELECT 'pk_users', count(*) FROM (SELECT 1 FROM users GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'pk_songs', count(*) FROM (SELECT 1 FROM songs GROUP BY song_id HAVING count(*) > 1)
UNION ALL
SELECT 'pk_artists', count(*) FROM (SELECT 1 FROM artists GROUP BY artist_id HAVING count(*) > 1)
UNION ALL
SELECT 'pk_time', count(*) FROM (SELECT 1 FROM times GROUP BY start_time HAVING count(*) > 1)
UNION ALL SELECT 'fk_users', count(*) FROM facts ANTI JOIN users USING (user_id)
UNION ALL SELECT 'fk_songs', count(*) FROM facts ANTI JOIN songs USING (song_id)
UNION ALL SELECT 'fk_artists', count(*) FROM facts ANTI JOIN artists USING (artist_id)
UNION ALL SELECT 'fk_time', count(*) FROM facts ANTI JOIN times USING (start_time)
