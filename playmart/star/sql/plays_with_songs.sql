SELECT f.*, s.title, s.year, s.duration
FROM (${songplay_facts}) f
JOIN (${song_rows}) s ON s.song_id = f.song_id
