WITH seconds AS (
    SELECT unnest(range(ts // 1000, ts // 1000 + ceil(length)::BIGINT)) AS second
    FROM (${distinct_plays})
    WHERE ts IS NOT NULL AND length > 0 AND length <= 86400
)
SELECT make_timestamp(second // 3600 * 3600 * 1000000) AS hour_start, count(*) AS peak_plays,
       make_timestamp(second * 1000000) AS peak_at
FROM seconds
GROUP BY second
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_plays DESC, second) = 1
