WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dl AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.discount, o.customer_id, o.rep_id, o.order_date,
           p.product_name, p.category, l.quantity * l.unit_price * (1 - l.discount) AS rev,
           l.quantity * p.unit_cost AS cst
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
    WHERE o.status = 'Delivered'
)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       strftime(min(order_date), '%b %Y') AS period, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(rev) - sum(cst), 2) AS DECIMAL(38,2)) AS profit
FROM dl GROUP BY 1, 2
