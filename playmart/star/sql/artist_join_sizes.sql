WITH plays AS (SELECT artist_id, count(*) AS n FROM (${songplay_facts}) GROUP BY artist_id)
SELECT artist_id, count(*) AS artist_rows, coalesce(max(n), 0) AS plays,
       coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM (${artist_rows}) LEFT JOIN plays USING (artist_id)
GROUP BY artist_id
