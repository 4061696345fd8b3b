SELECT DISTINCT * EXCLUDE (ts)
FROM (${event_times})
WHERE start_time IN (SELECT start_time FROM (${songplay_facts}))
