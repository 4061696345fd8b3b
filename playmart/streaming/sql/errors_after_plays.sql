SELECT DISTINCT userid AS user_id, sessionid AS session_id, p.ts AS play_ts, p.artist, p.song,
                e.ts AS error_ts, e.status
FROM staging_events p JOIN staging_events e USING (userid, sessionid)
WHERE p.page = 'NextSong' AND e.status >= 400 AND e.ts - p.ts BETWEEN 0 AND 60000
