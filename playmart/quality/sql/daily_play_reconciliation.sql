WITH logged AS (
    SELECT make_timestamp(ts * 1000)::DATE AS play_date, count(*) AS logged_rows,
           count(*) FILTER (EXISTS (
               FROM staging_songs s
               WHERE s.artist_name = e.artist AND s.title = e.song AND s.duration = e.length
           )) AS matched_rows
    FROM (${logged_plays}) e
    GROUP BY ALL
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM (${offered_songplays})
            WHERE start_time::DATE IS NOT DISTINCT FROM play_date) AS offered,
           (SELECT count(*) FROM (${songplay_facts}) WHERE start_time::DATE = play_date) AS facts
    FROM logged
)
SELECT play_date, logged_rows, matched_rows, logged_rows - matched_rows AS unmatched_rows,
       matched_rows / logged_rows AS match_rate, offered - facts AS refused_facts,
       facts AS stored_facts
FROM counted
