SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id))::INT AS place,
       artist_id, count(*) AS plays,
       (plays / sum(plays) OVER (PARTITION BY location))
           / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM (${songplay_facts})
WHERE location <> ''
GROUP BY location, artist_id
QUALIFY place <= 8
