WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dln AS (
    SELECT l.item_id, l.order_id, o.customer_id, o.rep_id, o.order_date,
           l.quantity * l.unit_price * (1 - l.discount) AS rev
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id
    WHERE o.status = 'Delivered'
), g AS (
    SELECT s.rep_id, s.rep_name, r.region_name, s.target_amount, count(DISTINCT d.order_id) AS orders_closed,
           sum(d.rev) AS rev
    FROM sales_reps s JOIN sales_regions r ON s.region_id = r.region_id JOIN dln d ON d.rep_id = s.rep_id
    GROUP BY 1, 2, 3, 4
)
SELECT rep_id, rep_name, region_name, orders_closed, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue_generated,
       target_amount, CAST(sign(CAST((rev) * 10000 AS HUGEINT)) * sign(CAST((target_amount) * 10000 AS HUGEINT)) * ((abs(CAST((rev) * 10000 AS HUGEINT)) * 20000 + abs(CAST((target_amount) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((target_amount) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS target_achievement_pct,
       CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS rank
FROM g
