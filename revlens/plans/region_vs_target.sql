WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dln AS (
    SELECT l.item_id, l.order_id, o.customer_id, o.rep_id, o.order_date,
           l.quantity * l.unit_price * (1 - l.discount) AS rev
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id
    WHERE o.status = 'Delivered'
), pairs AS (
    SELECT r.region_id, r.region_name, d.rev, t.target_revenue
    FROM dln d
    JOIN customers c ON d.customer_id = c.customer_id
    JOIN sales_regions r ON c.region_id = r.region_id
    LEFT JOIN monthly_targets t
      ON t.region_id = r.region_id AND t.year = year(d.order_date) AND t.month = month(d.order_date)
)
SELECT region_id, region_name, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS actual_revenue,
       CAST(coalesce(sum(target_revenue), 0) AS DECIMAL(38,2)) AS target_revenue,
       CAST(sign(CAST((sum(rev)) * 10000 AS HUGEINT)) * sign(CAST((sum(target_revenue)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(rev)) * 10000 AS HUGEINT)) * 20000 + abs(CAST((sum(target_revenue)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((sum(target_revenue)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS achievement_pct
FROM pairs GROUP BY region_id, region_name
