-- Missing hours of registered stations estimated from the 3 nearest neighbours (1/d^2).
WITH dist AS (
    SELECT a.id, b.id AS neighbor_id, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
    FROM gauge_stations a JOIN gauge_stations b ON a.id <> b.id
),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbor_id) AS rk FROM dist) WHERE rk <= 3),
span AS (
    SELECT h.station_id, min(epoch_us(timestamp_hour)) AS lo, max(epoch_us(timestamp_hour)) AS hi
    FROM gauge_hourly h JOIN gauge_stations s ON s.id = h.station_id GROUP BY 1
),
hours AS (SELECT station_id, unnest(range(lo, hi + 1, 3600000000)) AS us FROM span),
missing AS (
    SELECT station_id, us FROM hours
    WHERE NOT EXISTS (SELECT 1 FROM gauge_hourly g WHERE g.station_id = hours.station_id AND epoch_us(g.timestamp_hour) = hours.us)
),
used AS (
    SELECT m.station_id, m.us, nn.distance_km, g.value
    FROM missing m JOIN nn ON nn.id = m.station_id
    JOIN gauge_hourly g ON g.station_id = nn.neighbor_id AND epoch_us(g.timestamp_hour) = m.us
),
agg AS (
    SELECT station_id, us,
           count(*) FILTER (WHERE distance_km = 0) AS n_zero,
           avg(CAST(value AS DOUBLE)) FILTER (WHERE distance_km = 0) AS zero_mean,
           sum(value / (distance_km * distance_km)) FILTER (WHERE distance_km <> 0)
             / sum(1.0 / (distance_km * distance_km)) FILTER (WHERE distance_km <> 0) AS idw,
           count(*) AS n_all
    FROM used GROUP BY 1, 2
)
SELECT m.station_id, to_timestamp(m.us // 1000000) AS timestamp_hour,
       CASE WHEN a.n_zero > 0 THEN a.zero_mean ELSE a.idw END AS estimate,
       CAST(CASE WHEN a.n_zero > 0 THEN a.n_zero ELSE coalesce(a.n_all, 0) END AS INTEGER) AS n_used
FROM missing m LEFT JOIN agg a ON a.station_id = m.station_id AND a.us = m.us
