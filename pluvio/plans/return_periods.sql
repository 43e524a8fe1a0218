-- The heaviest 1 to 24 hours of each well-covered local year, and how many years apart such rain is expected.
WITH h AS (
    SELECT station_id, value, epoch_us(timestamp_hour) AS t0,
           year(make_timestamp(epoch_us(timestamp_hour) + 28800000000)) AS year
    FROM gauge_hourly
), counted AS (
    SELECT station_id, year FROM h GROUP BY ALL
    HAVING count(DISTINCT t0 // 3600000000) / (24.0 * dayofyear(make_date(year, 12, 31))) >= 0.9
), spells AS (
    SELECT station_id, year, t0, d, sum(value) OVER (
        PARTITION BY station_id, d ORDER BY t0 RANGE BETWEEN CURRENT ROW AND d * 3600000000 - 1 FOLLOWING) AS total
    FROM h, (VALUES (1), (3), (6), (12), (24)) AS durations(d)
), maxima AS (
    SELECT station_id, d, year, max(total)::BIGINT AS x, arg_max(t0, (total, -t0)) AS t0
    FROM spells SEMI JOIN counted USING (station_id, year) GROUP BY ALL
), stations AS (
    SELECT a.station_id, a.d, count(DISTINCT a.year) AS n, avg(a.x) AS m,
           avg(abs(a.x - b.x)) FILTER (a.year <> b.year) / 2 AS s
    FROM maxima a JOIN maxima b ON a.station_id = b.station_id AND a.d = b.d
    GROUP BY ALL HAVING count(DISTINCT a.year) > 1
), network AS (
    SELECT d, sum(n * s / m) / sum(n) / ln(2) AS a FROM stations WHERE m > 0 GROUP BY d
)
SELECT station_id, d AS duration_hours, year, x AS max_total, make_timestamptz(t0) AS started_at,
       CASE WHEN m > 0 AND a > 0 THEN 1 / (1 - exp(-exp(-(x / m - (1 - 0.5772156649 * a)) / a))) END AS return_period
FROM maxima JOIN stations USING (station_id, d) LEFT JOIN network USING (d)
