SELECT * FROM (${logged_plays_per_artist}) ORDER BY plays DESC, artist NULLS LAST LIMIT 8
