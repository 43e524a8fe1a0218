-- Hourly totals of readings whose local time (UTC+8) lies in [2023-09-01, 2024-06-21).
-- Local midnight is 16:00 UTC of the previous day.
SELECT station_id,
       to_timestamp((epoch_us("timestamp") - (epoch_us("timestamp") + 28800000000) % 3600000000) // 1000000) AS timestamp_hour,
       CAST(sum(value) AS BIGINT) AS value,
       CAST(count(*) AS BIGINT) AS n_readings
FROM gauge_readings
WHERE epoch_us("timestamp") >= epoch_us(TIMESTAMP '2023-08-31 16:00:00')
  AND epoch_us("timestamp") < epoch_us(TIMESTAMP '2024-06-20 16:00:00')
GROUP BY 1, 2
