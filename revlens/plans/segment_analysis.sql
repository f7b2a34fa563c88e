WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dln AS (
    SELECT l.item_id, l.order_id, o.customer_id, o.rep_id, o.order_date,
           l.quantity * l.unit_price * (1 - l.discount) AS rev
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id
    WHERE o.status = 'Delivered'
)
SELECT c.segment, count(DISTINCT c.customer_id) AS customers, count(DISTINCT d.order_id) AS orders,
       CAST(round(sum(d.rev), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(sign(CAST((sum(d.rev)) * 10000 AS HUGEINT)) * sign(CAST((count(DISTINCT d.order_id)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(d.rev)) * 10000 AS HUGEINT)) * 200 + abs(CAST((count(DISTINCT d.order_id)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((count(DISTINCT d.order_id)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS avg_order_value
FROM customers c JOIN dln d ON c.customer_id = d.customer_id
GROUP BY c.segment
