SELECT f.*, a.name AS artist_name, a.location AS artist_location, a.latitude, a.longitude
FROM (${songplay_facts}) f
JOIN (${artist_rows}) a ON a.artist_id = f.artist_id
