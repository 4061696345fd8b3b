SELECT * FROM (${logged_plays}) WHERE userid IS NOT NULL
