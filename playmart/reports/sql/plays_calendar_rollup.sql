WITH spread AS (
    SELECT *, unnest(['day', 'week', 'month', 'year', 'all']) AS grain FROM (${songplay_facts})
)
SELECT grain, date_trunc(nullif(grain, 'all'), start_time)::DATE AS period_start, level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM spread
GROUP BY GROUPING SETS ((grain, period_start, level), (grain, period_start))
