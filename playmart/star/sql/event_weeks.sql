SELECT start_time, week FROM (${event_times})
