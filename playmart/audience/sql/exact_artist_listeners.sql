SELECT artist, count(DISTINCT userid) AS listeners
FROM (${plays_with_user})
WHERE artist IS NOT NULL
GROUP BY artist
