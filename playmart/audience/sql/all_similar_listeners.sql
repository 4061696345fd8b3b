WITH heard AS (
    SELECT userid, artist, song, count(*) OVER (PARTITION BY userid) AS tracks
    FROM (${plays_with_user})
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY userid, artist, song
    QUALIFY tracks >= 10
)
SELECT a.userid AS user_id, b.userid AS other_user_id, count(*) AS shared_tracks,
       count(*) / (a.tracks + b.tracks - count(*)) AS jaccard
FROM heard a JOIN heard b USING (artist, song)
WHERE a.userid < b.userid
GROUP BY a.userid, b.userid, a.tracks, b.tracks
HAVING jaccard >= 0.5
