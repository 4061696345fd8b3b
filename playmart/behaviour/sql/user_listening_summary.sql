WITH favourites AS (
    SELECT userid, artist AS top_artist, count(*) AS top_plays
    FROM (${user_plays})
    WHERE artist IS NOT NULL
    GROUP BY userid, artist
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY top_plays DESC, artist) = 1
)
SELECT userid AS user_id, count(*) AS plays, count(DISTINCT sessionid) AS sessions,
       count(DISTINCT play_date) AS active_days, count(DISTINCT artist) AS artists,
       coalesce(sum(length) FILTER (length > 0), 0) AS played_seconds, top_artist,
       top_plays / count(*) AS top_artist_share
FROM (${user_plays}) LEFT JOIN favourites USING (userid)
GROUP BY userid, top_artist, top_plays
