WITH RECURSIVE steps AS (
    SELECT userid, ts,
           CASE WHEN page = 'NextSong' AND level = 'free' THEN 1 WHEN page = 'Upgrade' THEN 2
                WHEN page = 'Confirm Upgrade' THEN 3
                WHEN page = 'NextSong' AND level = 'paid' THEN 4 END AS stage_no
    FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
reached (userid, stage_no, ts, waited_ms) AS (
    SELECT userid, 1, min(ts), NULL::BIGINT FROM steps WHERE stage_no = 1 GROUP BY userid
    UNION ALL
    SELECT r.userid, s.stage_no, min(s.ts), min(s.ts - r.ts)
    FROM reached r
    JOIN steps s ON s.userid = r.userid AND s.stage_no = r.stage_no + 1 AND s.ts > r.ts
    GROUP BY r.userid, s.stage_no
)
SELECT stage_no, count(userid) AS users,
       users / nullif(lag(users) OVER (ORDER BY stage_no), 0) AS conversion,
       avg(waited_ms) / 1000 AS mean_seconds
FROM (SELECT unnest([1, 2, 3, 4]) AS stage_no) LEFT JOIN reached USING (stage_no)
GROUP BY stage_no
