SELECT start_time, year FROM (${event_times})
