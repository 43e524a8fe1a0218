-- Per map cell and day, the total of the nearest reporting station, by brute force.
WITH d AS (
    SELECT station_id, make_timestamp(epoch_us(timestamp) + 28800000000)::DATE AS local_date, sum(value) AS total_value
    FROM gauge_readings GROUP BY ALL
), c AS (
    SELECT a.i::INT AS cell_lat, b.i::INT AS cell_lon, radians((a.i + 0.5) / 10) AS lat, radians((b.i + 0.5) / 10) AS lon
    FROM range(40, 60) a(i), range(1140, 1170) b(i)
), near AS (
    SELECT cell_lat, cell_lon, id,
           2 * 6371.0088 * asin(least(1, sqrt(pow(sin((radians(latitude) - lat) / 2), 2)
               + cos(lat) * cos(radians(latitude)) * pow(sin((radians(longitude) - lon) / 2), 2)))) AS distance_km
    FROM c, gauge_stations
)
SELECT cell_lat, cell_lon, local_date, station_id, distance_km, total_value
FROM near JOIN d ON station_id = id
QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon, local_date ORDER BY distance_km, id) = 1
