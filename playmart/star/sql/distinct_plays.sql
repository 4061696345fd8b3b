SELECT DISTINCT *, make_timestamp(ts * 1000)::DATE AS play_date FROM (${logged_plays})
