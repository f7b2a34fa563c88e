WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT rep_name, region_name, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
FROM dfact GROUP BY rep_name, region_name
