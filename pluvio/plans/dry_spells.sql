-- Runs of at least 7 consecutive local days with readings and a zero total.
WITH d AS (
    SELECT station_id, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date, sum(value) AS total
    FROM gauge_readings GROUP BY 1, 2
),
g AS (
    SELECT station_id, local_date,
           local_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY local_date) AS INTEGER) AS grp
    FROM d WHERE total = 0
)
SELECT station_id, min(local_date) AS start_date, max(local_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days
FROM g GROUP BY station_id, grp HAVING count(*) >= 7
