-- Station-hours whose hourly row is missing or older than the last load of its readings.
WITH l AS (
    SELECT station_id, to_timestamp((epoch_us("timestamp") - (epoch_us("timestamp") + 28800000000) % 3600000000) // 1000000) AS timestamp_hour, max(extraction_timestamp) AS last_load
    FROM gauge_readings GROUP BY 1, 2
)
SELECT l.station_id, l.timestamp_hour, l.last_load, h.updated_at
FROM l LEFT JOIN gauge_hourly h ON h.station_id = l.station_id AND h.timestamp_hour = l.timestamp_hour
WHERE h.updated_at IS NULL OR h.updated_at < l.last_load
