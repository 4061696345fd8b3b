SELECT file_path, v['song_id'] AS song_id, v['artist_id'] AS artist_id,
       try_cast(v['artist_latitude'] AS DOUBLE) AS artist_latitude,
       try_cast(v['artist_longitude'] AS DOUBLE) AS artist_longitude,
       v['artist_location'] AS artist_location, v['artist_name'] AS artist_name,
       try_cast(v['duration'] AS DOUBLE) AS duration, try_cast(v['num_songs'] AS INT) AS num_songs,
       v['title'] AS title, try_cast(v['year'] AS INT) AS year
FROM (${loadable_records})
WHERE feed = 'song'
