WITH staging_events AS (${loaded_events}), staging_songs AS (${loaded_songs})
SELECT * FROM (${songplay_facts}) JOIN (${time_rows}) USING (start_time)
