SELECT artist_name, title, duration, list_sort(list(DISTINCT song_id)) AS song_ids,
       (SELECT count(*) FROM (${distinct_plays})
        WHERE artist = artist_name AND song = title AND length = duration) AS plays
FROM staging_songs
WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL AND song_id IS NOT NULL
GROUP BY artist_name, title, duration
HAVING count(DISTINCT song_id) > 1
