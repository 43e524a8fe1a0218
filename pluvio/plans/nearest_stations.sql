-- The 3 nearest other stations of every station (haversine, radius 6371.0088 km), by brute force.
WITH d AS (
    SELECT a.id, b.id AS neighbor_id, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
    FROM gauge_stations a JOIN gauge_stations b ON a.id <> b.id
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbor_id) AS rk FROM d)
SELECT id, CAST(rk AS INTEGER) AS rank, neighbor_id, distance_km FROM r WHERE rk <= 3
