-- Station totals per local year and month over hours before 2024-03-01 00:00 local.
WITH h AS (
    SELECT station_id, value,
           DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d
    FROM gauge_hourly
    WHERE epoch_us(timestamp_hour) < epoch_us(TIMESTAMP '2024-02-29 16:00:00')
)
SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(value) AS BIGINT) AS total_value, CAST(count(*) AS INTEGER) AS n_hours
FROM h GROUP BY 1, 2, 3
