-- Total, count and peak of readings per station and local day.
SELECT station_id, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS local_date,
       CAST(sum(value) AS BIGINT) AS total_value, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(max(value) AS INTEGER) AS max_value
FROM gauge_readings GROUP BY 1, 2
