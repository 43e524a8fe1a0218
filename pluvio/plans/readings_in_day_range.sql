-- Readings of local dates 2024-02-28 to 2024-03-01 inclusive, with their local date.
SELECT station_id, "timestamp", value,
       DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date
FROM gauge_readings
WHERE epoch_us("timestamp") >= epoch_us(TIMESTAMP '2024-02-27 16:00:00')
  AND epoch_us("timestamp") < epoch_us(TIMESTAMP '2024-03-01 16:00:00')
