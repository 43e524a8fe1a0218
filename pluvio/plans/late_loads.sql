-- Station-days with rows loaded after 00:00 local two days after the day.
WITH r AS (SELECT station_id, extraction_timestamp, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date FROM gauge_readings)
SELECT station_id, local_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE epoch_us(extraction_timestamp) >
            (CAST(local_date - DATE '1970-01-01' AS BIGINT) + 2) * 86400000000 - 28800000000) AS BIGINT) AS n_late,
       min(extraction_timestamp) AS first_load, max(extraction_timestamp) AS last_load
FROM r GROUP BY 1, 2
HAVING count(*) FILTER (WHERE epoch_us(extraction_timestamp) >
            (CAST(local_date - DATE '1970-01-01' AS BIGINT) + 2) * 86400000000 - 28800000000) > 0
