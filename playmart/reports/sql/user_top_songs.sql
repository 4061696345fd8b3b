SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY count(*) DESC, max(start_time) DESC, song_id
       ))::INT AS place,
       song_id, count(*) AS plays, max(start_time) AS last_played
FROM (${songplay_facts})
GROUP BY user_id, song_id
QUALIFY place <= 8
