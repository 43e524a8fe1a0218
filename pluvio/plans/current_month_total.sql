-- Station totals over local February 2024 (all of it, including days after the 15th).
SELECT station_id, CAST(sum(value) AS BIGINT) AS total_value, CAST(count(*) AS INTEGER) AS n_hours
FROM gauge_hourly
WHERE epoch_us(timestamp_hour) >= epoch_us(TIMESTAMP '2024-01-31 16:00:00')
  AND epoch_us(timestamp_hour) < epoch_us(TIMESTAMP '2024-02-29 16:00:00')
GROUP BY 1
