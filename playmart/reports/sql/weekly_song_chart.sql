WITH ranked AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS place
    FROM (${songplay_facts})
    GROUP BY week_start, song_id
)
SELECT r.week_start, r.place, r.song_id, r.plays, p.place AS previous_place,
       (count(*) OVER (PARTITION BY r.song_id ORDER BY r.week_start))::INT AS weeks_on_chart
FROM ranked r
LEFT JOIN ranked p ON p.song_id = r.song_id AND p.week_start = r.week_start - 7
WHERE r.place <= 8
