WITH staging_events AS (${loaded_events}), staging_songs AS (${loaded_songs})
SELECT * FROM (${standard_report})
