WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT year, rep_name, region_name, count(DISTINCT order_id) AS orders,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM dfact GROUP BY year, rep_name, region_name
