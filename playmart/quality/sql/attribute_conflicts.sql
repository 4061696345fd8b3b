WITH cells (table_name, key_value, column_name, value) AS (
    SELECT 'users', user_id::VARCHAR, unnest(['first_name', 'last_name', 'gender', 'level']),
           unnest([first_name, last_name, gender, level])
    FROM (${user_rows})
    UNION
    SELECT 'songs', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
           unnest([title, artist_id, year::VARCHAR, duration::VARCHAR])
    FROM (${song_rows})
    UNION
    SELECT 'artists', artist_id, unnest(['name', 'location', 'latitude', 'longitude']),
           unnest([name, location, latitude::VARCHAR, longitude::VARCHAR])
    FROM (${artist_rows})
)
SELECT table_name, key_value, column_name, count(*) AS value_count
FROM cells
GROUP BY ALL
HAVING count(*) > 1
