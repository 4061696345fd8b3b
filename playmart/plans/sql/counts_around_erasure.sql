WITH kept_events AS (
    FROM staging_events
    WHERE userid IS NULL OR userid IN (
        SELECT userid FROM staging_events WHERE ts >= epoch_ms(TIMESTAMP '2024-12-30')
    )
)
SELECT table_name, loaded.row_count AS rows_before, kept.row_count AS rows_after,
       loaded.user_count AS users_before, kept.user_count AS users_after
FROM (${rows_and_users}) AS loaded
JOIN (WITH staging_events AS (FROM kept_events) FROM (${rows_and_users})) AS kept USING (table_name)
