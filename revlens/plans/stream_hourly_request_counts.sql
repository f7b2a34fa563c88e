WITH r AS (SELECT DISTINCT * FROM order_requests)
SELECT CAST(date_trunc('hour', received_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', received_at AT TIME ZONE 'UTC') AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT request_id) AS requests, count(DISTINCT customer_id) AS customers, sum(quantity) AS units
FROM r GROUP BY 1, 2
