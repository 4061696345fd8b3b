WITH cells AS (
    SELECT 'staging_events' AS table_name, name AS column_name, value[1] AS text
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM staging_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'staging_songs', name, value[1]
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM staging_songs) ON COLUMNS(*))
),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('staging_events', 'staging_songs')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       if(is_text, count(*) FILTER (text = ''), NULL) AS empty_count,
       if(is_text, max(strlen(text)), NULL) AS max_bytes,
       if(is_text, count(*) FILTER (strlen(text) > 256), NULL) AS over_256_bytes
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
