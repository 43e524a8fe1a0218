-- Share of each local day's 288 five-minute slots with a reading, first to last day.
WITH r AS (
    SELECT station_id, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date, epoch_us("timestamp") // 300000000 AS slot
    FROM gauge_readings
),
d AS (
    SELECT station_id, local_date, count(DISTINCT slot) AS n_slots, count(*) AS n FROM r GROUP BY 1, 2
),
span AS (
    SELECT station_id, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM d GROUP BY 1
)
SELECT s.station_id, s.local_date, CAST(coalesce(d.n_slots, 0) AS INTEGER) AS n_slots,
       coalesce(d.n_slots, 0) / 288.0 AS uptime, CAST(coalesce(d.n, 0) AS BIGINT) AS n_readings
FROM span s LEFT JOIN d ON d.station_id = s.station_id AND d.local_date = s.local_date
