-- Stored hourly rows of local 2023-09-01..2024-02-29 against a fresh rollup of readings.
WITH f AS (
    SELECT station_id, to_timestamp((epoch_us("timestamp") - (epoch_us("timestamp") + 28800000000) % 3600000000) // 1000000) AS timestamp_hour, sum(value) AS v
    FROM gauge_readings
    WHERE epoch_us("timestamp") >= epoch_us(TIMESTAMP '2023-08-31 16:00:00')
      AND epoch_us("timestamp") < epoch_us(TIMESTAMP '2024-02-29 16:00:00')
    GROUP BY 1, 2
),
s AS (
    SELECT station_id, timestamp_hour, value FROM gauge_hourly
    WHERE epoch_us(timestamp_hour) >= epoch_us(TIMESTAMP '2023-08-31 16:00:00')
      AND epoch_us(timestamp_hour) < epoch_us(TIMESTAMP '2024-02-29 16:00:00')
)
SELECT coalesce(f.station_id, s.station_id) AS station_id, coalesce(f.timestamp_hour, s.timestamp_hour) AS timestamp_hour,
       CAST(s.value AS INTEGER) AS stored_value, CAST(f.v AS BIGINT) AS recomputed_value,
       CASE WHEN s.value IS NULL THEN 'missing' WHEN f.v IS NULL THEN 'orphaned' ELSE 'different' END AS status
FROM f FULL OUTER JOIN s ON f.station_id = s.station_id AND f.timestamp_hour = s.timestamp_hour
WHERE s.value IS NULL OR f.v IS NULL OR s.value <> f.v
