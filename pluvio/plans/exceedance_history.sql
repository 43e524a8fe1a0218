-- Every station-month whose total beats the rounded mean of the same month in earlier years.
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
SELECT x.station_id, x.year, x.month, s.name AS location, CAST(x.total AS BIGINT) AS total_value,
       CAST(CAST((200 * x.s_prev + x.n_prev) // (2 * x.n_prev) AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS avg_value
FROM x JOIN gauge_stations s ON s.id = x.station_id
WHERE x.n_prev > 0 AND x.total * 100 > (200 * x.s_prev + x.n_prev) // (2 * x.n_prev)
