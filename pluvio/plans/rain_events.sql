-- Wet readings split into events by dry intervals longer than 30 minutes.
WITH w AS (
    SELECT station_id, "timestamp", value,
           lag("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS prev
    FROM gauge_readings WHERE value > 0
),
f AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_id ORDER BY "timestamp") AS ev
    FROM w
)
SELECT station_id, min("timestamp") AS event_start, max("timestamp") AS event_end,
       CAST(count(*) AS BIGINT) AS n_wet, CAST(sum(value) AS BIGINT) AS total_value, CAST(max(value) AS INTEGER) AS peak_value
FROM f GROUP BY station_id, ev
