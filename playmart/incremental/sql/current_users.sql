WITH delivered AS (${all_events})
SELECT * EXCLUDE (first_ts) FROM (WITH staging_events AS (FROM delivered) ${latest_users})
