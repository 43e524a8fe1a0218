-- Daily totals against the mean of the 3 nearest neighbours' totals that day.
WITH dist AS (
    SELECT a.id, b.id AS neighbor_id, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
    FROM gauge_stations a JOIN gauge_stations b ON a.id <> b.id
),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbor_id) AS rk FROM dist) WHERE rk <= 3),
d AS (
    SELECT station_id, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date, sum(value) AS total
    FROM gauge_readings GROUP BY 1, 2
)
SELECT d.station_id, d.local_date, CAST(any_value(d.total) AS BIGINT) AS total_value, CAST(count(*) AS INTEGER) AS n_neighbors,
       avg(CAST(o.total AS DOUBLE)) AS neighbor_mean, any_value(d.total) - avg(CAST(o.total AS DOUBLE)) AS diff
FROM d JOIN nn ON nn.id = d.station_id JOIN d o ON o.station_id = nn.neighbor_id AND o.local_date = d.local_date
GROUP BY 1, 2
