-- Totals per station-month, network month and network year.
WITH h AS (SELECT station_id, value, DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d FROM gauge_hourly)
SELECT 'station_month' AS level, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, station_id,
       CAST(sum(value) AS BIGINT) AS total_value, 1 AS n_stations, CAST(count(*) AS BIGINT) AS n_hours
FROM h GROUP BY 2, 3, 4
UNION ALL
SELECT 'month', CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER), NULL,
       CAST(sum(value) AS BIGINT), CAST(count(DISTINCT station_id) AS INTEGER), CAST(count(*) AS BIGINT)
FROM h GROUP BY 2, 3
UNION ALL
SELECT 'year', CAST(year(d) AS INTEGER), NULL, NULL,
       CAST(sum(value) AS BIGINT), CAST(count(DISTINCT station_id) AS INTEGER), CAST(count(*) AS BIGINT)
FROM h GROUP BY 2
