SELECT table_name, if(written_on_restart, 0, row_count) AS rows_at_stop, row_count AS rows_at_end,
       written_on_restart
FROM (SELECT *, table_name IN ('users', 'songs', 'artists', 'time') AS written_on_restart
      FROM (${loaded_row_counts}))
