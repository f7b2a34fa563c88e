WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT discount, count(*) AS lines, sum(revenue) AS revenue, sum(profit) AS profit,
       CAST(sign(CAST((sum(profit)) * 10000 AS HUGEINT)) * sign(CAST((sum(revenue)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(profit)) * 10000 AS HUGEINT)) * 20000 + abs(CAST((sum(revenue)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((sum(revenue)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS margin_pct
FROM dfact GROUP BY discount
