WITH active AS (
    SELECT DISTINCT userid, date_trunc('week', play_date)::DATE AS week FROM (${user_plays})
),
members AS (
    SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM active
    GROUP BY userid
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM active JOIN members USING (userid)
GROUP BY cohort_week, weeks_since, cohort_size
