WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dln AS (
    SELECT l.item_id, l.order_id, o.customer_id, o.rep_id, o.order_date,
           l.quantity * l.unit_price * (1 - l.discount) AS rev
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id
    WHERE o.status = 'Delivered'
), g AS (
    SELECT c.customer_id, c.customer_name, c.segment, r.region_name, count(DISTINCT d.order_id) AS total_orders,
           sum(d.rev) AS rev, min(d.order_date) AS first_order, max(d.order_date) AS last_order
    FROM customers c JOIN sales_regions r ON c.region_id = r.region_id JOIN dln d ON d.customer_id = c.customer_id
    GROUP BY 1, 2, 3, 4
)
SELECT customer_id, customer_name, segment, region_name, total_orders,
       CAST(round(rev, 2) AS DECIMAL(38,2)) AS lifetime_value, first_order, last_order
FROM g ORDER BY rev DESC NULLS LAST, customer_id LIMIT 5
