-- Station-days before local 2024-03-01: retired if the hourly table has the total of every hour with readings.
WITH hours AS (
    SELECT station_id, (epoch_us("timestamp") + 28800000000) // 3600000000 AS hour_no, sum(value) AS total, count(*) AS n
    FROM gauge_readings
    WHERE epoch_us("timestamp") < epoch_us(TIMESTAMP '2024-02-29 16:00:00')
    GROUP BY 1, 2
),
stored AS (
    SELECT station_id, (epoch_us(timestamp_hour) + 28800000000) // 3600000000 AS hour_no, value FROM gauge_hourly
)
SELECT h.station_id, DATE '1970-01-01' + CAST(h.hour_no // 24 AS INTEGER) AS local_date,
       CAST(sum(h.n) AS BIGINT) AS n_readings,
       CAST(count(*) FILTER (s.value IS DISTINCT FROM h.total) AS INTEGER) AS n_unsafe_hours,
       count(*) FILTER (s.value IS DISTINCT FROM h.total) = 0 AS retired
FROM hours h LEFT JOIN stored s ON s.station_id = h.station_id AND s.hour_no = h.hour_no
GROUP BY 1, 2
