-- The 10 wettest stations of every local month.
WITH m AS (
    SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, sum(value) AS total
    FROM (SELECT station_id, value, DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d FROM gauge_hourly) GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total DESC, station_id) AS rk FROM m)
SELECT year, month, CAST(rk AS INTEGER) AS rank, station_id, CAST(total AS BIGINT) AS total_value FROM r WHERE rk <= 10
