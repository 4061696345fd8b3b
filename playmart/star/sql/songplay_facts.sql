SELECT *
FROM (${offered_songplays})
WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL
  AND song_id IS NOT NULL AND artist_id IS NOT NULL AND session_id IS NOT NULL
