WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dl AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.discount, o.customer_id, o.rep_id, o.order_date,
           p.product_name, p.category, l.quantity * l.unit_price * (1 - l.discount) AS rev,
           l.quantity * p.unit_cost AS cst
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
    WHERE o.status = 'Delivered'
)
SELECT category, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(rev) - sum(cst), 2) AS DECIMAL(38,2)) AS profit,
       CAST(sign(CAST((sum(discount)) * 10000 AS HUGEINT)) * sign(CAST((count(discount)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(discount)) * 10000 AS HUGEINT)) * 20000 + abs(CAST((count(discount)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((count(discount)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS avg_discount_pct
FROM dl GROUP BY category
