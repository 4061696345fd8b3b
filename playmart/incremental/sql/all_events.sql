SELECT NULL::DATE AS batch_date, * FROM staging_events
UNION ALL
SELECT * FROM incoming_events
