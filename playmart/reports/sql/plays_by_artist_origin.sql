WITH positions AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM (${artist_rows})
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ORDER BY ALL
)
SELECT (floor(latitude / 5) * 5)::INT AS cell_latitude,
       (floor(longitude / 5) * 5)::INT AS cell_longitude, count(*) AS plays,
       count(DISTINCT artist_id) AS artists, count(DISTINCT user_id) AS listeners
FROM (${songplay_facts}) LEFT JOIN positions USING (artist_id)
GROUP BY ALL
