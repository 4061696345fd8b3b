WITH RECURSIVE heard AS (
    SELECT DISTINCT userid, sessionid, artist
    FROM (${plays_with_user})
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL
),
total AS (SELECT count(DISTINCT (userid, sessionid)) AS baskets FROM heard),
found (userid, sessionid, artists) AS (
    SELECT userid, sessionid, [artist] FROM heard
    UNION ALL
    SELECT userid, sessionid, artists || [artist]
    FROM found JOIN heard USING (userid, sessionid)
    WHERE len(artists) < 4 AND artist > artists[-1]
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= greatest(10, (FROM total) / 500)
)
SELECT artists, count(*) AS sessions, count(*) / (FROM total) AS support
FROM found
WHERE len(artists) > 1
GROUP BY artists
