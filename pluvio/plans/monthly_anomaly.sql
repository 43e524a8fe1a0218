-- Each station-month against the mean of the same month in earlier years.
WITH h AS (
    SELECT station_id, value, DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d FROM gauge_hourly
),
m AS (
    SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, sum(value) AS total
    FROM h GROUP BY 1, 2, 3
),
x AS (
    SELECT m.*,
           (SELECT count(*) FROM m p WHERE p.station_id = m.station_id AND p.month = m.month AND p.year < m.year) AS n_prev,
           (SELECT sum(total) FROM m p WHERE p.station_id = m.station_id AND p.month = m.month AND p.year < m.year) AS s_prev
    FROM m
)
SELECT station_id, year, month, CAST(total AS BIGINT) AS total_value, CAST(n_prev AS INTEGER) AS n_years,
       CAST(CAST((200 * s_prev + n_prev) // (2 * n_prev) AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS avg_value,
       CAST(CAST(total * 100 - (200 * s_prev + n_prev) // (2 * n_prev) AS DECIMAL(24, 0)) * 0.01 AS DECIMAL(24, 2)) AS anomaly,
       CASE WHEN s_prev = 0 THEN NULL ELSE CAST(total AS DOUBLE) * n_prev / CAST(s_prev AS DOUBLE) END AS ratio
FROM x WHERE n_prev > 0
