WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dln AS (
    SELECT l.item_id, l.order_id, o.customer_id, o.rep_id, o.order_date,
           l.quantity * l.unit_price * (1 - l.discount) AS rev
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id
    WHERE o.status = 'Delivered'
), x AS (
    SELECT r.region_id, r.region_name, year(d.order_date) AS y, month(d.order_date) AS m, d.rev
    FROM dln d JOIN customers c ON d.customer_id = c.customer_id JOIN sales_regions r ON c.region_id = r.region_id
), a AS (SELECT region_id, region_name, sum(rev) AS rev FROM x GROUP BY region_id, region_name),
t AS (
    SELECT t.region_id, sum(t.target_revenue) AS tgt FROM monthly_targets t
    WHERE EXISTS (SELECT 1 FROM x WHERE x.region_id = t.region_id AND x.y = t.year AND x.m = t.month)
    GROUP BY t.region_id
)
SELECT a.region_id, a.region_name, CAST(round(a.rev, 2) AS DECIMAL(38,2)) AS actual_revenue,
       CAST(coalesce(t.tgt, 0) AS DECIMAL(38,2)) AS target_revenue,
       CAST(sign(CAST((a.rev) * 10000 AS HUGEINT)) * sign(CAST((coalesce(t.tgt, 0)) * 10000 AS HUGEINT)) * ((abs(CAST((a.rev) * 10000 AS HUGEINT)) * 20000 + abs(CAST((coalesce(t.tgt, 0)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((coalesce(t.tgt, 0)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS achievement_pct
FROM a LEFT JOIN t ON a.region_id = t.region_id
