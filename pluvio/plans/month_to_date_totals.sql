-- Day totals and running month totals per station and local day.
WITH d AS (
    SELECT station_id, DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS local_date, sum(value) AS day_total
    FROM gauge_hourly GROUP BY 1, 2
)
SELECT station_id, local_date, CAST(day_total AS BIGINT) AS day_total,
       CAST(sum(day_total) OVER (PARTITION BY station_id, date_trunc('month', local_date) ORDER BY local_date) AS BIGINT) AS mtd_total
FROM d
