SELECT * FROM (${distinct_plays}) WHERE userid IS NOT NULL AND ts IS NOT NULL
