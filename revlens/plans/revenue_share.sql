WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), g AS (SELECT region_name, sum(revenue) AS revenue FROM dfact GROUP BY region_name)
SELECT region_name, revenue, CAST(sign(CAST((revenue) * 10000 AS HUGEINT)) * sign(CAST(((SELECT sum(revenue) FROM g)) * 10000 AS HUGEINT)) * ((abs(CAST((revenue) * 10000 AS HUGEINT)) * 2000 + abs(CAST(((SELECT sum(revenue) FROM g)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST(((SELECT sum(revenue) FROM g)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS share_pct FROM g
