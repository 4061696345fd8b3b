SELECT start_time, weekday FROM (${event_times})
