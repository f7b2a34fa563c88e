WITH c AS (SELECT DISTINCT * FROM order_status_changes WHERE status IS NOT NULL),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT o.order_id, o.customer_id, o.rep_id, o.order_date,
       CASE WHEN w.order_id IS NOT NULL THEN coalesce(w.ship_date, o.ship_date) ELSE o.ship_date END AS ship_date,
       CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE o.status END AS status
FROM sales_orders o LEFT JOIN w ON o.order_id = w.order_id
