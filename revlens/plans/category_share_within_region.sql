WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), g AS (SELECT region_name, category, sum(revenue) AS revenue FROM dfact GROUP BY region_name, category)
SELECT region_name, category, revenue,
       CAST(sign(CAST((revenue) * 10000 AS HUGEINT)) * sign(CAST((sum(revenue) OVER (PARTITION BY region_name)) * 10000 AS HUGEINT)) * ((abs(CAST((revenue) * 10000 AS HUGEINT)) * 2000 + abs(CAST((sum(revenue) OVER (PARTITION BY region_name)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((sum(revenue) OVER (PARTITION BY region_name)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS share_pct
FROM g
