WITH events AS (SELECT *, row_number() OVER () AS event_no FROM (${session_events})),
plays AS (FROM events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
credits AS (
    SELECT p.artist, p.song, r.page
    FROM events r JOIN plays p USING (userid, sessionid)
    WHERE r.page IN ('Like', 'Dislike') AND p.ts <= r.ts
    QUALIFY row_number()
        OVER (PARTITION BY r.event_no ORDER BY p.ts DESC, p.artist DESC, p.song DESC) = 1
)
SELECT artist, song,
       (SELECT count(*) FROM plays p WHERE p.artist = c.artist AND p.song = c.song) AS plays,
       count(*) FILTER (page = 'Like') AS likes, count(*) FILTER (page = 'Dislike') AS dislikes
FROM credits c
GROUP BY artist, song
