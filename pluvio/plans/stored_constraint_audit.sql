-- Key, not-null and length rules of the stored tables.
SELECT 'gauge_readings' AS table_name, 'duplicate_key' AS rule,
       CAST((SELECT count(*) FROM gauge_readings) - (SELECT count(*) FROM (SELECT DISTINCT station_id, "timestamp" FROM gauge_readings)) AS BIGINT) AS n_rows
UNION ALL SELECT 'gauge_readings', 'null', CAST(count(*) AS BIGINT) FROM gauge_readings
    WHERE station_id IS NULL OR value IS NULL OR "timestamp" IS NULL OR extraction_timestamp IS NULL
UNION ALL SELECT 'gauge_readings', 'long_id', CAST(count(*) AS BIGINT) FROM gauge_readings WHERE length(station_id) > 4
UNION ALL SELECT 'gauge_stations', 'duplicate_key',
       CAST((SELECT count(*) FROM gauge_stations) - (SELECT count(*) FROM (SELECT DISTINCT id FROM gauge_stations)) AS BIGINT)
UNION ALL SELECT 'gauge_stations', 'null', CAST(count(*) AS BIGINT) FROM gauge_stations
    WHERE id IS NULL OR name IS NULL OR latitude IS NULL OR longitude IS NULL OR extraction_timestamp IS NULL
UNION ALL SELECT 'gauge_stations', 'long_id', CAST(count(*) AS BIGINT) FROM gauge_stations WHERE length(id) > 4
UNION ALL SELECT 'gauge_hourly', 'duplicate_key',
       CAST((SELECT count(*) FROM gauge_hourly) - (SELECT count(*) FROM (SELECT DISTINCT station_id, timestamp_hour FROM gauge_hourly)) AS BIGINT)
UNION ALL SELECT 'gauge_hourly', 'null', CAST(count(*) AS BIGINT) FROM gauge_hourly
    WHERE station_id IS NULL OR value IS NULL OR timestamp_hour IS NULL OR updated_at IS NULL
UNION ALL SELECT 'gauge_hourly', 'long_id', CAST(count(*) AS BIGINT) FROM gauge_hourly WHERE length(station_id) > 4
UNION ALL SELECT 'gauge_hourly', 'not_hour_start', CAST(count(*) AS BIGINT) FROM gauge_hourly
    WHERE (epoch_us(timestamp_hour) + 28800000000) % 3600000000 <> 0
