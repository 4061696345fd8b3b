SELECT artist, song, length,
       CASE WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
            WHEN NOT EXISTS (FROM staging_songs WHERE artist_name = artist) THEN 'unknown_artist'
            WHEN NOT EXISTS (FROM staging_songs WHERE artist_name = artist AND title = song)
            THEN 'unknown_title'
            ELSE 'length_differs' END AS reason,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM (${distinct_plays})
ANTI JOIN staging_songs ON artist_name = artist AND title = song AND duration = length
GROUP BY artist, song, length
