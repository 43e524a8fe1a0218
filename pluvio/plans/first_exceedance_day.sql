-- First local day each station-month's running total passes its earlier-years mean.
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
),
d AS (
    SELECT station_id, d AS local_date, sum(value) AS day_total FROM h GROUP BY 1, 2
),
r AS (
    SELECT station_id, local_date, CAST(year(local_date) AS INTEGER) AS year, CAST(month(local_date) AS INTEGER) AS month,
           sum(day_total) OVER (PARTITION BY station_id, date_trunc('month', local_date) ORDER BY local_date) AS mtd
    FROM d
)
SELECT x.station_id, x.year, x.month, min(r.local_date) AS first_day,
       CAST(arg_min(r.mtd, r.local_date) AS BIGINT) AS mtd_total,
       CAST(any_value(x.total) AS BIGINT) AS month_total,
       CAST(CAST(any_value((200 * x.s_prev + x.n_prev) // (2 * x.n_prev)) AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS avg_value
FROM x JOIN r ON r.station_id = x.station_id AND r.year = x.year AND r.month = x.month
WHERE x.n_prev > 0 AND r.mtd * 100 > (200 * x.s_prev + x.n_prev) // (2 * x.n_prev)
GROUP BY 1, 2, 3
