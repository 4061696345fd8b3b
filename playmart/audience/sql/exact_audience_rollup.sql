SELECT grain, date_trunc(nullif(grain, 'all'), play_date)::DATE AS period_start, location,
       count(DISTINCT userid) AS listeners
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM (${user_plays}))
GROUP BY ALL
