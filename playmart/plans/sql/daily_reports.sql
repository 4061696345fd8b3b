WITH events AS (${all_events}),
songs AS (SELECT NULL::DATE AS batch_date, * FROM staging_songs UNION ALL FROM incoming_songs),
days (report_day) AS (
    SELECT batch_date FROM incoming_events UNION SELECT batch_date FROM incoming_songs
)
SELECT report_day AS batch_date, report.*
FROM days, LATERAL (
    WITH staging_events AS NOT MATERIALIZED (
        SELECT * EXCLUDE (batch_date) FROM events WHERE coalesce(batch_date <= report_day, true)
    ), staging_songs AS NOT MATERIALIZED (
        SELECT * EXCLUDE (batch_date) FROM songs WHERE coalesce(batch_date <= report_day, true)
    )
    SELECT * FROM (${standard_report})
) AS report
