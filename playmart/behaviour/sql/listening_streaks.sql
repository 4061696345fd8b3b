WITH days AS (SELECT DISTINCT userid, play_date FROM (${user_plays})),
streaks AS (
    SELECT userid, count(*)::INT AS days, min(play_date) AS first_day, max(play_date) AS last_day
    FROM (SELECT *, (row_number() OVER (PARTITION BY userid ORDER BY play_date))::INT AS day_no
          FROM days)
    GROUP BY userid, play_date - day_no
)
SELECT userid AS user_id, count(*) AS streaks, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       coalesce(max(days) FILTER (last_day = (SELECT max(play_date) FROM days)), 0) AS current_days
FROM streaks
GROUP BY userid
