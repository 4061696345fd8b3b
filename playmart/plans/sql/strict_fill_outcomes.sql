WITH offers (step_no, table_name, offered_rows, accepted_rows) AS (
    SELECT 1, 'songplays', count(*), (SELECT count(*) FROM (${songplay_facts}))
    FROM (${offered_songplays})
    UNION ALL SELECT 2, 'users', count(*), count(*) FROM (${user_rows})
    UNION ALL SELECT 3, 'songs', count(*), (SELECT count(*) FROM (${song_rows}))
    FROM (${offered_songs})
    UNION ALL SELECT 4, 'artists', count(*), count(*) FROM (${artist_rows})
),
steps AS (
    SELECT *, coalesce(min(step_no) FILTER (offered_rows > accepted_rows) OVER (), 6) AS failure
    FROM (SELECT * FROM offers
          UNION ALL
          SELECT 5, 'time', count(*), count(*) FROM (${time_rows})
          WHERE (SELECT offered_rows = accepted_rows FROM offers WHERE step_no = 1))
)
SELECT step_no, table_name, offered_rows, offered_rows - accepted_rows AS violating_rows,
       CASE WHEN step_no < failure THEN 'committed' WHEN step_no = failure THEN 'failed'
            ELSE 'skipped' END AS outcome,
       if(step_no < failure, offered_rows, 0) AS stored_rows
FROM steps
