WITH plays AS (
    SELECT artist, song, length,
           lead(min(ts)) OVER (
               PARTITION BY userid, sessionid ORDER BY min(ts), artist, song, length
           ) - min(ts) AS heard_ms
    FROM (${session_events})
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND length > 0
    GROUP BY userid, sessionid, iteminsession, artist, song, length
)
SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (heard_ms < length * 500) AS skips,
       skips / judged_plays AS skip_rate
FROM plays
WHERE heard_ms IS NOT NULL
GROUP BY artist, song
