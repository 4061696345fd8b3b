SELECT userid AS user_id, avg((hour < 6)::INT) AS night,
       avg((hour BETWEEN 6 AND 11)::INT) AS morning,
       avg((hour BETWEEN 12 AND 17)::INT) AS afternoon, avg((hour > 17)::INT) AS evening,
       avg((isodow(play_date) > 5)::INT) AS weekend
FROM (SELECT *, hour(make_timestamp(ts * 1000)) AS hour FROM (${user_plays}))
GROUP BY userid
