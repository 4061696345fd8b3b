WITH tracks AS (
    SELECT artist, song, length, count(*) AS plays FROM (${distinct_plays}) GROUP BY ALL
)
SELECT artist, song, length, song_id, abs(duration - length) AS length_gap, plays
FROM tracks
JOIN staging_songs
  ON regexp_replace(trim(lower(nfc_normalize(artist)), ' '), ' +', ' ', 'g')
     = regexp_replace(trim(lower(nfc_normalize(artist_name)), ' '), ' +', ' ', 'g')
 AND regexp_replace(trim(lower(nfc_normalize(song)), ' '), ' +', ' ', 'g')
     = regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g')
WHERE song_id IS NOT NULL AND length_gap <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY length_gap, song_id) = 1
