SELECT 1 AS load_no, * FROM (${songplay_facts})
UNION ALL
SELECT 2, * FROM (WITH staging_events AS (FROM incoming_events) ${songplay_facts})
