SELECT title AS song_title, count(*) AS no_of_plays
FROM (${plays_with_songs})
GROUP BY title
ORDER BY no_of_plays DESC, title
LIMIT 8
