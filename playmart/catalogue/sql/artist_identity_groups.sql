WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_id AS from_id, b.artist_id AS to_id
    FROM (${artist_rows}) a JOIN (${artist_rows}) b USING (name)
    WHERE name <> ''
),
reached (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM (${artist_rows})
    UNION
    SELECT artist_id, to_id FROM reached JOIN links ON from_id = other_id
)
SELECT artist_id, min(other_id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY artist_id
