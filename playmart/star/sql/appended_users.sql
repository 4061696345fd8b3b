SELECT * FROM (${user_rows})
UNION ALL
SELECT * FROM (WITH staging_events AS (SELECT * FROM incoming_events) ${user_rows})
