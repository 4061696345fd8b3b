WITH pending AS (
    FROM (${logged_plays})
    ANTI JOIN staging_songs ON artist = artist_name AND song = title AND length = duration
)
SELECT make_timestamp(ts // 1000 * 1000000) AS start_time, userid AS user_id, level, song_id,
       artist_id, sessionid AS session_id, location, useragent AS user_agent,
       min(batch_date) AS recovered_on
FROM pending JOIN incoming_songs ON artist = artist_name AND song = title AND length = duration
WHERE COLUMNS('^(ts|userid|level|song_id|artist_id|sessionid)$') IS NOT NULL
GROUP BY ALL
