-- Mean month total per station and month of the year over the years with rows, hours
-- before 2024-03-01 00:00 local; the exact mean rounded half up at 18 places.
WITH h AS (
    SELECT station_id, value, DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d
    FROM gauge_hourly
    WHERE epoch_us(timestamp_hour) < epoch_us(TIMESTAMP '2024-02-29 16:00:00')
),
m AS (SELECT station_id, year(d) AS y, month(d) AS mo, sum(value) AS total FROM h GROUP BY 1, 2, 3)
SELECT station_id, CAST(mo AS INTEGER) AS month, CAST(count(*) AS INTEGER) AS n_years,
       CAST(sum(total) AS BIGINT) AS total_sum,
       CAST((CAST(sum(total) AS HUGEINT) * 2000000000000000000 + count(*)) // (2 * count(*)) AS DECIMAL(38, 0))
           * CAST('0.000000000000000001' AS DECIMAL(38, 18)) AS avg_value
FROM m GROUP BY 1, 2
