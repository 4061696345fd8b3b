SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, artist_id, count(*) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners,
       plays / sum(plays) OVER (PARTITION BY year, month) AS share,
       rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS place
FROM (${songplay_facts})
GROUP BY year, month, artist_id
