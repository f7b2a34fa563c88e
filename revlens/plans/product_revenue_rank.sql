WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), n AS (SELECT DISTINCT product_name FROM products),
s AS (SELECT p.product_name, sum(ml.rev) AS rev FROM ml JOIN products p ON ml.product_id = p.product_id GROUP BY 1),
t AS (SELECT n.product_name, CAST(coalesce(s.rev, 0) AS DECIMAL(38,4)) AS total_revenue FROM n LEFT JOIN s USING (product_name))
SELECT product_name, total_revenue, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM t
