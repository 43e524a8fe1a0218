-- Per 5-minute slot: stations reporting, stations wet, and the wet share.
WITH s AS (
    SELECT to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 300000000) // 1000000) AS slot_start,
           station_id, sum(value) AS v
    FROM gauge_readings GROUP BY 1, 2
)
SELECT slot_start, CAST(count(*) AS INTEGER) AS n_reporting, CAST(count(*) FILTER (WHERE v > 0) AS INTEGER) AS n_wet,
       count(*) FILTER (WHERE v > 0) / count(*) AS wet_fraction
FROM s GROUP BY 1
