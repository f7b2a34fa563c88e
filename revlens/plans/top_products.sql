WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dl AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.discount, o.customer_id, o.rep_id, o.order_date,
           p.product_name, p.category, l.quantity * l.unit_price * (1 - l.discount) AS rev,
           l.quantity * p.unit_cost AS cst
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
    WHERE o.status = 'Delivered'
), g AS (
    SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
           CAST(sum(quantity) AS BIGINT) AS units_sold, sum(rev) AS rev, sum(cst) AS cst
    FROM dl GROUP BY product_id
)
SELECT product_id, product_name, category, units_sold, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(sign(CAST((rev - cst) * 10000 AS HUGEINT)) * sign(CAST((rev) * 10000 AS HUGEINT)) * ((abs(CAST((rev - cst) * 10000 AS HUGEINT)) * 20000 + abs(CAST((rev) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((rev) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS margin_pct
FROM g ORDER BY rev DESC NULLS LAST, product_id LIMIT 10
