SELECT userid AS user_id, sessionid AS session_id, make_timestamp(min(ts) * 1000) AS started,
       make_timestamp(max(ts) * 1000) AS ended, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       coalesce(sum(length) FILTER (page = 'NextSong' AND length > 0), 0) AS played_seconds,
       coalesce(max(iteminsession::BIGINT + 1) FILTER (iteminsession >= 0), 0)
           - count(DISTINCT iteminsession) FILTER (iteminsession >= 0) AS missing_items
FROM (${session_events})
GROUP BY userid, sessionid
