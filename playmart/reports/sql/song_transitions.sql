WITH steps AS (
    SELECT song_id, lead(song_id) OVER played AS next_song_id
    FROM (SELECT DISTINCT user_id, session_id, start_time, song_id FROM (${songplay_facts}))
    WINDOW played AS (PARTITION BY user_id, session_id ORDER BY start_time, song_id)
    QUALIFY lead(start_time) OVER played > start_time
)
SELECT song_id, next_song_id, count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY song_id) AS probability
FROM steps
GROUP BY song_id, next_song_id
