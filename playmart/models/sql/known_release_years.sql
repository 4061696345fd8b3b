SELECT song_id, min(year) FILTER (year > 0) AS known_year
FROM staging_songs
WHERE song_id IS NOT NULL
GROUP BY song_id
