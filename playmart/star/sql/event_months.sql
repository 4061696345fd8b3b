SELECT start_time, month FROM (${event_times})
