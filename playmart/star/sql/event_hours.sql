SELECT start_time, hour FROM (${event_times})
