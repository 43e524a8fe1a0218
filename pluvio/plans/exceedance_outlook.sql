-- For every past day, in how many earlier years the rest of the month would have led to an alert.
WITH d AS (
    SELECT station_id, make_timestamp(epoch_us(timestamp_hour) + 28800000000)::DATE AS local_date, sum(value) AS day_total
    FROM gauge_hourly GROUP BY ALL
), t AS (
    SELECT *, year(local_date) AS y, month(local_date) AS m, day(local_date) AS dom,
           sum(day_total) OVER (PARTITION BY station_id, year(local_date), month(local_date) ORDER BY local_date) AS mtd
    FROM d
), months AS (
    SELECT station_id, y, m, sum(day_total) AS total FROM t GROUP BY ALL
), averages AS (
    SELECT a.station_id, a.y, a.m, a.total, count(*) AS n_years,
           round(sum(b.total)::DECIMAL(18, 6) / count(*), 2)::DECIMAL(23, 2) AS avg_value
    FROM months a JOIN months b ON a.station_id = b.station_id AND a.m = b.m AND b.y < a.y
    GROUP BY ALL
), rest AS (
    SELECT t.station_id, t.local_date, p.y AS past, t.mtd + coalesce(sum(r.day_total), 0) AS outcome
    FROM t
    JOIN months p ON p.station_id = t.station_id AND p.m = t.m AND p.y < t.y
    LEFT JOIN t r ON r.station_id = t.station_id AND r.y = p.y AND r.m = t.m AND r.dom > t.dom
    GROUP BY t.station_id, t.local_date, p.y, t.mtd
)
SELECT t.station_id, t.local_date, t.mtd AS mtd_total, a.avg_value, a.n_years,
       count(*) FILTER (rest.outcome > a.avg_value) AS n_above,
       count(*) FILTER (rest.outcome > a.avg_value) / a.n_years::DOUBLE AS likelihood,
       a.total > a.avg_value AS exceeded
FROM t
JOIN averages a USING (station_id, y, m)
JOIN rest ON rest.station_id = t.station_id AND rest.local_date = t.local_date
GROUP BY t.station_id, t.local_date, t.mtd, a.avg_value, a.n_years, a.total
