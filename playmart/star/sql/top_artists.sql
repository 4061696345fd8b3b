SELECT artist_name, count(*) AS no_of_plays
FROM (${plays_with_artists})
GROUP BY artist_name
ORDER BY no_of_plays DESC, artist_name NULLS LAST
LIMIT 8
