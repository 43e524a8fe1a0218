-- Alert set for 2024-02-15: February totals per station against the exact mean of
-- February totals of earlier local years (UTC+8), rounded half away from zero.
WITH h AS (
    SELECT station_id, value,
           DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d
    FROM gauge_hourly
),
m AS (
    SELECT station_id, year(d) AS y, sum(value) AS total
    FROM h
    WHERE month(d) = 2 AND year(d) <= 2024
    GROUP BY station_id, year(d)
),
cur AS (SELECT station_id, total FROM m WHERE y = 2024),
base AS (
    SELECT station_id, (200 * sum(total) + count(*)) // (2 * count(*)) AS hundredths
    FROM m WHERE y < 2024 GROUP BY station_id
)
SELECT c.station_id,
       s.name AS location,
       CAST(c.total AS BIGINT) AS total_value,
       CAST(CAST(b.hundredths AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS avg_value,
       CAST(row_number() OVER (ORDER BY c.total DESC, c.station_id) AS INTEGER) AS alert_rank
FROM cur c
JOIN base b ON b.station_id = c.station_id
JOIN gauge_stations s ON s.id = c.station_id
WHERE c.total * 100 > b.hundredths
