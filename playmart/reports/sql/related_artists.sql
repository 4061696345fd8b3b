WITH heard AS (
    SELECT user_id, session_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (${songplay_facts})
    GROUP BY user_id, session_id, artist_id
)
SELECT a.artist_id,
       (row_number() OVER (PARTITION BY a.artist_id ORDER BY count(*) DESC, b.artist_id))::INT
           AS place,
       b.artist_id AS other_artist_id, count(*) AS shared_sessions,
       count(*) / sqrt(a.sessions * b.sessions) AS cosine
FROM heard a JOIN heard b USING (user_id, session_id)
WHERE a.artist_id <> b.artist_id
GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
HAVING count(*) >= 2
QUALIFY place <= 8
