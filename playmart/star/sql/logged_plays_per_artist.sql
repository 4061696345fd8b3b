SELECT artist, count(*) AS plays FROM (${logged_plays}) GROUP BY artist
