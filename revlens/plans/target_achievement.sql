WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), d AS (
    SELECT c.region_id, sum(ml.rev) AS rev
    FROM ml JOIN sales_orders o ON ml.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Delivered' GROUP BY 1
), t AS (SELECT region_id, sum(target_revenue) AS tgt FROM monthly_targets GROUP BY 1)
SELECT r.region_id, r.region_name, CAST(coalesce(d.rev, 0) AS DECIMAL(38,4)) AS delivered_revenue,
       CAST(coalesce(t.tgt, 0) AS DECIMAL(38,2)) AS target_revenue,
       coalesce(CAST(coalesce(d.rev, 0) AS DOUBLE) / nullif(CAST(coalesce(t.tgt, 0) AS DOUBLE), 0), 0) * 100
           AS target_achievement_pct
FROM sales_regions r LEFT JOIN d ON r.region_id = d.region_id LEFT JOIN t ON r.region_id = t.region_id
