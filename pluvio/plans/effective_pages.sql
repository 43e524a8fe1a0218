-- The first successful landed fetch of each page (earliest fetch, then smallest id).
SELECT region, request_date, page_no, arg_min(page_id, (fetched_at, page_id)) AS page_id,
       min(fetched_at) AS fetched_at, arg_min(body, (fetched_at, page_id)) AS body
FROM gauge_pages WHERE http_status = 200 GROUP BY 1, 2, 3
