-- Runs of consecutive exceeding calendar months per station.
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
e AS (
    SELECT x.station_id, x.year * 12 + x.month - 1 AS idx
    FROM x JOIN gauge_stations s ON s.id = x.station_id
    WHERE x.n_prev > 0 AND x.total * 100 > (200 * x.s_prev + x.n_prev) // (2 * x.n_prev)
),
g AS (SELECT station_id, idx, idx - row_number() OVER (PARTITION BY station_id ORDER BY idx) AS grp FROM e)
SELECT station_id,
       make_date(CAST(min(idx) // 12 AS BIGINT), CAST(min(idx) % 12 + 1 AS BIGINT), 1) AS start_month,
       make_date(CAST(max(idx) // 12 AS BIGINT), CAST(max(idx) % 12 + 1 AS BIGINT), 1) AS end_month,
       CAST(count(*) AS INTEGER) AS n_months
FROM g GROUP BY station_id, grp
