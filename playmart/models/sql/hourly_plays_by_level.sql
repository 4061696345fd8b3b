SELECT level, date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, count(*) AS plays
FROM (${distinct_plays})
WHERE ts IS NOT NULL AND level IN ('free', 'paid')
GROUP BY level, hour_start
