SELECT e.artist, e.song, e.length, make_timestamp(e.ts // 1000 * 1000000) AS start_time,
       e.userid AS user_id, e.level, e.sessionid AS session_id, e.location,
       e.useragent AS user_agent, s.song_id, s.artist_id
FROM staging_events e
JOIN staging_songs s ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
WHERE e.page = 'NextSong'
