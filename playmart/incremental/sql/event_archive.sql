SELECT *, count(*) AS copies, year(make_timestamp(ts * 1000))::INT AS year,
       month(make_timestamp(ts * 1000))::INT AS month
FROM staging_events
GROUP BY ALL
