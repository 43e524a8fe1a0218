-- Registered stations' daily totals per 0.1-degree cell and local day.
WITH d AS (
    SELECT station_id, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date, sum(value) AS total
    FROM gauge_readings GROUP BY 1, 2
)
SELECT CAST(floor(s.latitude * 10) AS INTEGER) AS cell_lat, CAST(floor(s.longitude * 10) AS INTEGER) AS cell_lon,
       d.local_date, CAST(count(*) AS INTEGER) AS n_stations, CAST(sum(d.total) AS BIGINT) AS total_value,
       sum(d.total) / count(*) AS mean_value
FROM d JOIN gauge_stations s ON s.id = d.station_id GROUP BY 1, 2, 3
