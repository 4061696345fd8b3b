WITH songs AS (
    SELECT song_id, min(year) FILTER (year > 0) // 10 * 10 AS decade
    FROM staging_songs
    WHERE song_id IS NOT NULL
    GROUP BY song_id
)
SELECT decade, count(DISTINCT song_id) AS songs,
       count(*) FILTER (user_id IS NULL) AS unplayed_songs, count(user_id) AS plays,
       count(DISTINCT user_id) AS listeners
FROM songs LEFT JOIN (${songplay_facts}) USING (song_id)
GROUP BY decade
