-- Span and volume of each station's readings and hourly rows, and registration.
WITH r AS (SELECT station_id, min("timestamp") AS a, max("timestamp") AS b, count(*) AS n FROM gauge_readings GROUP BY 1),
h AS (SELECT station_id, min(timestamp_hour) AS a, max(timestamp_hour) AS b, count(*) AS n FROM gauge_hourly GROUP BY 1),
ids AS (SELECT station_id FROM r UNION SELECT station_id FROM h UNION SELECT id FROM gauge_stations)
SELECT i.station_id, r.a AS first_reading, r.b AS last_reading, CAST(coalesce(r.n, 0) AS BIGINT) AS n_readings,
       h.a AS first_hour, h.b AS last_hour, CAST(coalesce(h.n, 0) AS BIGINT) AS n_hours,
       i.station_id IN (SELECT id FROM gauge_stations) AS registered
FROM ids i LEFT JOIN r ON r.station_id = i.station_id LEFT JOIN h ON h.station_id = i.station_id
