-- Heaviest [t, t + 60 min) sum starting at a reading, per station and local day.
WITH r AS (
    SELECT station_id, "timestamp", epoch_us("timestamp") AS us, value, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date
    FROM gauge_readings
),
w AS (
    SELECT station_id, "timestamp", local_date,
           sum(value) OVER (PARTITION BY station_id ORDER BY us RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS s
    FROM r
)
SELECT station_id, local_date, CAST(max(s) AS BIGINT) AS max_sum, arg_min("timestamp", (-s, "timestamp")) AS window_start
FROM w GROUP BY 1, 2
