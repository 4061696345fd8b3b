WITH complete_events AS (
    SELECT * FROM staging_events
    WHERE ts IS NOT NULL AND userid IS NOT NULL AND level IS NOT NULL AND sessionid IS NOT NULL
),
complete_songs AS (SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT 1 AS attempt, * FROM (${strict_fill_outcomes})
UNION ALL
SELECT 2, *
FROM (WITH staging_events AS (FROM complete_events), staging_songs AS (FROM complete_songs)
      SELECT * FROM (${strict_fill_outcomes}))
