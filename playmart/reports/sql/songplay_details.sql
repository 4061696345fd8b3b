WITH songs AS (
    SELECT DISTINCT ON (song_id) song_id, title, year AS release_year, duration
    FROM (${song_rows}) ORDER BY ALL
),
artists AS (
    SELECT artist_id, min(name) AS artist_name FROM (${artist_rows}) GROUP BY artist_id
),
users AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender
    FROM (${user_rows}) ORDER BY ALL NULLS LAST
)
SELECT *, hour(start_time)::INT AS hour, dayofweek(start_time)::INT AS weekday
FROM (${songplay_facts})
LEFT JOIN songs USING (song_id)
LEFT JOIN artists USING (artist_id)
LEFT JOIN users USING (user_id)
