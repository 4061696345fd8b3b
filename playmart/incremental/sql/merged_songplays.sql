SELECT make_timestamp(ts // 1000 * 1000000) AS start_time, userid AS user_id, level, song_id,
       artist_id, sessionid AS session_id, location, useragent AS user_agent,
       first(batch_date ORDER BY batch_date NULLS FIRST) AS first_batch
FROM (${all_events})
JOIN staging_songs ON artist = artist_name AND song = title AND length = duration
WHERE page = 'NextSong' AND COLUMNS('^(ts|userid|level|song_id|artist_id|sessionid)$') IS NOT NULL
GROUP BY ALL
