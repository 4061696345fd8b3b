SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT userid) FILTER (page = 'NextSong') AS listeners
FROM (SELECT DISTINCT * FROM staging_events WHERE ts IS NOT NULL)
GROUP BY hour_start
