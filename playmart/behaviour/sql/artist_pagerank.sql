WITH RECURSIVE steps AS (
    SELECT artist, lead(artist) OVER (PARTITION BY userid, sessionid ORDER BY ts, artist) AS target
    FROM (${session_events})
    WHERE page = 'NextSong' AND artist IS NOT NULL
    GROUP BY userid, sessionid, ts, artist
),
edges AS (
    SELECT artist, target, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM steps
    WHERE artist <> target
    GROUP BY artist, target
),
scores (iteration, artist, score) AS (
    SELECT 0, artist, 1 / count(*) OVER () FROM steps GROUP BY artist
    UNION ALL
    SELECT iteration + 1, s.artist,
           0.15 / count(*) OVER ()
               + 0.85 * (coalesce(inflow, 0)
                         + sum(if(linking.artist IS NULL, score, 0)) OVER () / count(*) OVER ())
    FROM scores s
    LEFT JOIN (SELECT target, sum(score * share) AS inflow
               FROM scores JOIN edges USING (artist) GROUP BY target) ON target = s.artist
    LEFT JOIN (SELECT DISTINCT artist FROM edges) linking ON linking.artist = s.artist
    WHERE iteration < 20
)
SELECT artist, score FROM scores WHERE iteration = 20
