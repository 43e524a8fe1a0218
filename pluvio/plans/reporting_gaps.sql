-- Consecutive readings of a station more than 60 minutes apart.
WITH p AS (
    SELECT station_id, "timestamp",
           lag("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS prev
    FROM gauge_readings
)
SELECT station_id, prev AS gap_start, "timestamp" AS gap_end,
       CAST((epoch_us("timestamp") - epoch_us(prev)) // 1000000 AS BIGINT) AS gap_seconds
FROM p WHERE prev IS NOT NULL AND epoch_us("timestamp") - epoch_us(prev) > 3600000000
