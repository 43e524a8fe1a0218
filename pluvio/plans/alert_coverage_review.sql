-- Past alerts judged again by the months of their history in which nine tenths of the hours have a row.
WITH h AS (
    SELECT station_id, value, epoch_us(timestamp_hour) // 3600000000 AS hour,
           make_timestamp(epoch_us(timestamp_hour) + 28800000000) AS local_time
    FROM gauge_hourly
), m AS (
    SELECT station_id, year(local_time) AS y, month(local_time) AS m, sum(value) AS total,
           count(DISTINCT hour) / (24.0 * day(last_day(min(local_time)::DATE))) AS share
    FROM h GROUP BY ALL
), j AS (
    SELECT a.station_id, a.y, a.m, a.total, a.share, count(*) AS n_years, sum(b.total) AS s,
           count(*) FILTER (b.share >= 0.9) AS n_complete, sum(b.total) FILTER (b.share >= 0.9) AS cs
    FROM m a JOIN m b ON a.station_id = b.station_id AND a.m = b.m AND b.y < a.y
    GROUP BY ALL
), r AS (
    SELECT *, round(s::DECIMAL(18, 6) / n_years, 2)::DECIMAL(23, 2) AS avg_value,
           CASE WHEN n_complete > 0 THEN round(cs::DECIMAL(18, 6) / n_complete, 2)::DECIMAL(23, 2) END AS complete_avg
    FROM j
)
SELECT station_id, y AS year, m AS month, total AS total_value, avg_value, n_years, n_complete, complete_avg,
       share::DOUBLE AS month_share,
       CASE WHEN n_complete = 0 THEN 'unproven' WHEN total > complete_avg THEN 'confirmed' ELSE 'withdrawn' END AS verdict
FROM r
WHERE total > avg_value AND station_id IN (SELECT id FROM gauge_stations)
