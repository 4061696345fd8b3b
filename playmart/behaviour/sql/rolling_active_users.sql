WITH active AS (
    SELECT userid, play_date AS day, min(play_date) OVER (PARTITION BY userid) AS first_day
    FROM (${user_plays})
    GROUP BY userid, play_date
)
SELECT play_date, count(DISTINCT userid) FILTER (day = play_date) AS users_1d,
       count(DISTINCT userid) FILTER (day > play_date - 7) AS users_7d,
       count(DISTINCT userid) AS users_28d,
       count(DISTINCT userid) FILTER (first_day = play_date) AS new_users
FROM (SELECT DISTINCT day AS play_date FROM active)
JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
