-- One row per JSON object and staging column: the value's text, and whether it fits the column.
WITH staging_columns AS (
    SELECT 'log' AS feed, column_no, '$."' || json_path[4:-3] || '"' AS path,
           ['artist', 'auth', 'firstname', 'gender', 'iteminsession', 'lastname', 'length', 'level',
            'location', 'method', 'page', 'registration', 'sessionid', 'song', 'status', 'ts',
            'useragent', 'userid'][column_no] AS name
    FROM log_jsonpaths
    UNION ALL
    SELECT 'song', column_no, '$.' || name, name
    FROM unnest(['song_id', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
                 'artist_name', 'duration', 'num_songs', 'title', 'year'])
         WITH ORDINALITY AS song_columns (name, column_no)
)
SELECT *,
       CASE WHEN coalesce(text, '') = '' THEN true
            WHEN name IN ('iteminsession', 'status', 'num_songs', 'year')
            THEN regexp_full_match(text, '-?(0|[1-9]\d*)') AND try_cast(text AS INT) IS NOT NULL
            WHEN name IN ('sessionid', 'ts', 'userid')
            THEN regexp_full_match(text, '-?(0|[1-9]\d*)') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN name IN ('length', 'registration', 'artist_latitude', 'artist_longitude',
                          'duration')
            THEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                 AND isfinite(try_cast(text AS DOUBLE))
            ELSE true END AS fits
FROM (SELECT feed, file_path, line_no, column_no, name, json_extract_string(object, path) AS text
      FROM (${raw_records}) JOIN staging_columns USING (feed)
      WHERE object IS NOT NULL)
