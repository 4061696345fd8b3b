SELECT *
FROM (${offered_songs})
WHERE title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL AND duration IS NOT NULL
