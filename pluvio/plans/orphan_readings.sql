-- Stations with readings but no station row.
SELECT station_id, CAST(count(*) AS BIGINT) AS n_readings, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       CAST(sum(value) AS BIGINT) AS total_value
FROM gauge_readings WHERE station_id NOT IN (SELECT id FROM gauge_stations) GROUP BY 1
