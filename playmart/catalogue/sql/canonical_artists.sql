WITH votes AS (SELECT DISTINCT * FROM staging_songs WHERE artist_id IS NOT NULL),
names AS (
    SELECT artist_id, artist_name AS name FROM votes WHERE name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
),
locations AS (
    SELECT artist_id, artist_location AS location FROM votes WHERE location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
),
positions AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM votes
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude,
       count(DISTINCT nullif(artist_name, '')) AS name_count, count(DISTINCT song_id) AS song_count
FROM votes
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN positions USING (artist_id)
GROUP BY ALL
