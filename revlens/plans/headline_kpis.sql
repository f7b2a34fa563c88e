WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), o AS (SELECT order_id, sum(revenue) AS rev FROM dfact GROUP BY order_id)
SELECT (SELECT count(*) FROM dfact) AS lines, (SELECT count(DISTINCT order_id) FROM dfact) AS orders,
       (SELECT sum(revenue) FROM dfact) AS revenue, (SELECT sum(profit) FROM dfact) AS profit,
       (SELECT CAST(sign(CAST((sum(profit)) * 10000 AS HUGEINT)) * sign(CAST((sum(revenue)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(profit)) * 10000 AS HUGEINT)) * 20000 + abs(CAST((sum(revenue)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((sum(revenue)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 FROM dfact) AS margin_pct,
       (SELECT CAST(sign(CAST((sum(rev)) * 10000 AS HUGEINT)) * sign(CAST((count(rev)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(rev)) * 10000 AS HUGEINT)) * 200 + abs(CAST((count(rev)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((count(rev)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 FROM o) AS avg_order_value
