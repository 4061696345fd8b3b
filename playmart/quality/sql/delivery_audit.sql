WITH delivered AS (
    SELECT batch_date, ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_date))))::VARCHAR AS event
    FROM incoming_events
),
history AS (SELECT to_json(struct_pack(*COLUMNS(*)))::VARCHAR AS event FROM staging_events),
events AS (
    SELECT batch_date, count(*) AS copies,
           batch_date - make_timestamp(ts * 1000)::DATE AS days_late,
           event IN (FROM history) OR batch_date > min(batch_date) OVER (PARTITION BY event)
               AS resent
    FROM delivered
    GROUP BY batch_date, ts, event
)
SELECT batch_date, sum(copies)::BIGINT AS delivered_rows, count(*) AS distinct_rows,
       count(*) FILTER (resent) AS resent_rows, count(*) FILTER (NOT resent) AS new_rows,
       count(*) FILTER (NOT resent AND days_late > 0) AS late_rows,
       coalesce(max(days_late) FILTER (NOT resent AND days_late > 0), 0)::INT AS max_days_late
FROM events
GROUP BY batch_date
