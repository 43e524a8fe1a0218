-- February 2024 exceedances of stations without a station row.
WITH h AS (SELECT station_id, value, DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d FROM gauge_hourly),
m AS (SELECT station_id, year(d) AS y, sum(value) AS total FROM h WHERE month(d) = 2 AND year(d) <= 2024 GROUP BY 1, 2),
cur AS (SELECT station_id, total FROM m WHERE y = 2024),
base AS (SELECT station_id, (200 * sum(total) + count(*)) // (2 * count(*)) AS hundredths FROM m WHERE y < 2024 GROUP BY 1)
SELECT c.station_id, CAST(c.total AS BIGINT) AS total_value,
       CAST(CAST(b.hundredths AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS avg_value
FROM cur c JOIN base b ON b.station_id = c.station_id
WHERE c.total * 100 > b.hundredths AND c.station_id NOT IN (SELECT id FROM gauge_stations)
