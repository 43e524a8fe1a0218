-- February averages over hours before 2024-02-01 00:00 local, in hundredths.
WITH h AS (
    SELECT station_id, value, DATE '1970-01-01' + CAST((epoch_us(timestamp_hour) + 28800000000) // 86400000000 AS INTEGER) AS d
    FROM gauge_hourly
    WHERE epoch_us(timestamp_hour) < epoch_us(TIMESTAMP '2024-01-31 16:00:00')
),
m AS (SELECT station_id, year(d) AS y, sum(value) AS total FROM h WHERE month(d) = 2 GROUP BY 1, 2)
SELECT station_id,
       CAST(CAST((200 * sum(total) + count(*)) // (2 * count(*)) AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS avg_value,
       CAST(count(*) AS INTEGER) AS n_years
FROM m GROUP BY 1
