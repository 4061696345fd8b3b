SELECT start_time, day FROM (${event_times})
