WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), n AS (SELECT DISTINCT rep_name FROM sales_reps),
s AS (
    SELECT r.rep_name, sum(ml.rev) AS rev
    FROM ml JOIN sales_orders o ON ml.order_id = o.order_id JOIN sales_reps r ON o.rep_id = r.rep_id
    WHERE o.status = 'Delivered' GROUP BY 1
),
t AS (SELECT n.rep_name, CAST(coalesce(s.rev, 0) AS DECIMAL(38,4)) AS delivered_revenue FROM n LEFT JOIN s USING (rep_name))
SELECT rep_name, delivered_revenue, CAST(rank() OVER (ORDER BY delivered_revenue DESC) AS INTEGER) AS revenue_rank FROM t
