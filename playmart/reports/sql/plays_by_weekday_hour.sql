SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour, count(user_id) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM range(168) AS slots (slot)
LEFT JOIN (${songplay_facts}) ON slot = 24 * dayofweek(start_time) + hour(start_time)
GROUP BY slot
