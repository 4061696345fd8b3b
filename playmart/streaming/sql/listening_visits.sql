WITH paused AS (
    SELECT userid, ts, page,
           ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS after_pause
    FROM (SELECT DISTINCT * FROM staging_events WHERE userid IS NOT NULL AND ts IS NOT NULL)
)
SELECT userid AS user_id, make_timestamp(min(ts) * 1000) AS started,
       make_timestamp(max(ts) * 1000) AS ended, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY ts) AS visit_no
      FROM paused)
GROUP BY userid, visit_no
