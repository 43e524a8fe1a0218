-- Runs of at least 12 equal non-zero consecutive readings.
WITH p AS (
    SELECT station_id, "timestamp", value,
           lag(value) OVER (PARTITION BY station_id ORDER BY "timestamp") AS prev
    FROM gauge_readings
),
f AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> value THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_id ORDER BY "timestamp") AS run
    FROM p
)
SELECT station_id, min("timestamp") AS run_start, max("timestamp") AS run_end,
       CAST(any_value(value) AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS n_readings
FROM f GROUP BY station_id, run
HAVING any_value(value) > 0 AND count(*) >= 12
