SELECT DISTINCT *
FROM staging_events
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
