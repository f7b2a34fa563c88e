SELECT status, count(*) AS order_count, CAST(sign(CAST((count(*)) * 10000 AS HUGEINT)) * sign(CAST(((SELECT count(*) FROM sales_orders)) * 10000 AS HUGEINT)) * ((abs(CAST((count(*)) * 10000 AS HUGEINT)) * 20000 + abs(CAST(((SELECT count(*) FROM sales_orders)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST(((SELECT count(*) FROM sales_orders)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS pct_of_total
FROM sales_orders GROUP BY status
