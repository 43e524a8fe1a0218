-- Mean value and wet share per station and local hour of the day.
SELECT station_id,
       CAST(((epoch_us(timestamp_hour) + 28800000000) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS n_hours,
       avg(CAST(value AS DOUBLE)) AS mean_value,
       avg(CASE WHEN value > 0 THEN 1.0 ELSE 0.0 END) AS wet_share
FROM gauge_hourly GROUP BY 1, 2
