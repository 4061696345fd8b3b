SELECT *,
       CASE table_name
           WHEN 'staging_events' THEN (SELECT count(DISTINCT userid) FROM staging_events)
           WHEN 'songplays' THEN (SELECT count(DISTINCT user_id) FROM (${songplay_facts}))
           WHEN 'users' THEN (SELECT count(DISTINCT user_id) FROM (${user_rows}))
       END AS user_count
FROM (${table_row_counts})
