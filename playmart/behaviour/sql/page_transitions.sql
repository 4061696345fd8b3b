WITH visits AS (
    SELECT page, lag(page) OVER visited AS before, lead(page) OVER visited AS after
    FROM (${session_events})
    WHERE page IS NOT NULL
    WINDOW visited AS (PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, page)
),
steps (from_page, to_page) AS (
    SELECT before, page FROM visits
    UNION ALL
    SELECT page, NULL FROM visits WHERE after IS NULL
)
SELECT from_page, to_page, count(*) AS moves,
       moves / sum(moves) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
