SELECT start_time::DATE AS play_date, song_id, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM (${merged_songplays})
GROUP BY ALL
