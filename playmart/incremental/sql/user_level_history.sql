WITH moments AS (
    SELECT userid AS user_id, make_timestamp(ts * 1000) AS valid_from, max(level) AS level
    FROM (${all_events})
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, (row_number() OVER periods)::INT AS period_no, level, valid_from,
       lead(valid_from) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY user_id ORDER BY valid_from)
