-- Every date of each distinct request's inclusive range (padding optional).
WITH r AS (
    SELECT DISTINCT request_id,
           CASE WHEN regexp_matches(start_date, '^\s*\d{4}-\d{1,2}-\d{1,2}\s*$') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END AS s,
           CASE WHEN regexp_matches(end_date, '^\s*\d{4}-\d{1,2}-\d{1,2}\s*$') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END AS e
    FROM ingest_requests
)
SELECT request_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS request_date
FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
