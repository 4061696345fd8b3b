WITH windowed AS (
    SELECT make_timestamp((ts // 21600000 - unnest([0, 1, 2, 3])) * 21600000000) AS window_start,
           artist
    FROM (${distinct_plays})
    WHERE ts IS NOT NULL AND artist IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist))::INT AS place,
       artist, count(*) AS plays
FROM windowed
GROUP BY window_start, artist
QUALIFY place <= 8
