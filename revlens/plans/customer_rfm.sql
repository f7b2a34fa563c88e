WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT customer_name, segment, region_name,
       CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS monetary
FROM dfact GROUP BY customer_name, segment, region_name
