SELECT song_id, title, artist_id, year, duration, batch_date AS last_batch
FROM (SELECT NULL::DATE AS batch_date, * FROM staging_songs UNION ALL SELECT * FROM incoming_songs)
WHERE COLUMNS('^(song_id|title|artist_id|year|duration)$') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song_id
    ORDER BY batch_date DESC NULLS LAST, year DESC, duration DESC, title DESC, artist_id DESC
) = 1
