-- levenshtein counts bytes, so both titles are first respelt with one byte per character.
WITH sought AS (
    SELECT artist, song, count(*) AS plays
    FROM (${distinct_plays}) ANTI JOIN staging_songs ON artist_name = artist AND title = song
    WHERE artist <> '' AND song <> ''
    GROUP BY ALL
),
pairs AS (
    SELECT sought.*, song_id, title, list_distinct(string_split(song || title, '')) AS alphabet
    FROM sought JOIN staging_songs ON artist_name = artist
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
),
measured AS (
    SELECT *,
           levenshtein(translate(song, letters, bytes), translate(title, letters, bytes))::INT
               AS distance
    FROM (SELECT *, array_to_string(alphabet, '') AS letters,
                 array_to_string([chr(n::INT) FOR n IN range(1, len(alphabet) + 1)], '') AS bytes
          FROM pairs)
)
SELECT artist, song, song_id, title, distance, plays
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1
