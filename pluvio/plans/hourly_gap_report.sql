-- Hours without an hourly row inside each station's active span.
WITH h AS (
    SELECT DISTINCT station_id, epoch_us(timestamp_hour) // 3600000000 AS hour FROM gauge_hourly
), g AS (
    SELECT *, coalesce(hour - lag(hour) OVER (PARTITION BY station_id ORDER BY hour) - 1, 0) AS missing FROM h
)
SELECT station_id,
       make_timestamp(min(hour) * 3600000000) AS first_hour,
       make_timestamp(max(hour) * 3600000000) AS last_hour,
       count(*) AS n_hours,
       max(hour) - min(hour) + 1 - count(*) AS n_missing,
       count(*) FILTER (missing > 0) AS n_gaps,
       max(missing) AS longest_gap
FROM g GROUP BY station_id
