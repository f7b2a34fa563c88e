WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dl AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.discount, o.customer_id, o.rep_id, o.order_date,
           p.product_name, p.category, l.quantity * l.unit_price * (1 - l.discount) AS rev,
           l.quantity * p.unit_cost AS cst
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
    WHERE o.status = 'Delivered'
)
SELECT count(DISTINCT order_id) AS total_orders, CAST(sum(rev) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(cst) AS DECIMAL(38,4)) AS total_cost, CAST(sum(rev) - sum(cst) AS DECIMAL(38,4)) AS gross_profit,
       CAST(sign(CAST((sum(rev) - sum(cst)) * 10000 AS HUGEINT)) * sign(CAST((sum(rev)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(rev) - sum(cst)) * 10000 AS HUGEINT)) * 20000 + abs(CAST((sum(rev)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((sum(rev)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS profit_margin_pct
FROM dl
