WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dln AS (
    SELECT l.item_id, l.order_id, o.customer_id, o.rep_id, o.order_date,
           l.quantity * l.unit_price * (1 - l.discount) AS rev
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id
    WHERE o.status = 'Delivered'
), s AS (
    SELECT r.region_id, CAST(year(d.order_date) AS INTEGER) AS year, CAST(month(d.order_date) AS INTEGER) AS month,
           sum(d.rev) AS rev
    FROM dln d JOIN customers c ON d.customer_id = c.customer_id JOIN sales_regions r ON c.region_id = r.region_id
    GROUP BY 1, 2, 3
), t AS (SELECT region_id, year, month, sum(target_revenue) AS tgt FROM monthly_targets GROUP BY 1, 2, 3),
k AS (
    SELECT coalesce(s.region_id, t.region_id) AS region_id, coalesce(s.year, t.year) AS year,
           coalesce(s.month, t.month) AS month, s.rev, t.tgt
    FROM s FULL OUTER JOIN t ON s.region_id = t.region_id AND s.year = t.year AND s.month = t.month
)
SELECT k.region_id, r.region_name, k.year, k.month, CAST(round(k.rev, 2) AS DECIMAL(38,2)) AS actual_revenue,
       CAST(k.tgt AS DECIMAL(38,2)) AS target_revenue, CAST(sign(CAST((k.rev) * 10000 AS HUGEINT)) * sign(CAST((k.tgt) * 10000 AS HUGEINT)) * ((abs(CAST((k.rev) * 10000 AS HUGEINT)) * 20000 + abs(CAST((k.tgt) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((k.tgt) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS achievement_pct
FROM k LEFT JOIN sales_regions r ON k.region_id = r.region_id
