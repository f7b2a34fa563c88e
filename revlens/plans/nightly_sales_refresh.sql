WITH merged AS (WITH c AS (SELECT DISTINCT * FROM order_status_changes WHERE status IS NOT NULL),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT o.order_id, o.customer_id, o.rep_id, o.order_date,
       CASE WHEN w.order_id IS NOT NULL THEN coalesce(w.ship_date, o.ship_date) ELSE o.ship_date END AS ship_date,
       CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE o.status END AS status
FROM sales_orders o LEFT JOIN w ON o.order_id = w.order_id),
created AS (WITH r AS (SELECT DISTINCT * FROM order_requests), v AS (
    SELECT r.*, p.unit_price,
           CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN r.rep_id IS NOT NULL AND s.rep_id IS NULL THEN 'unknown_rep'
                WHEN p.product_id IS NULL THEN 'unknown_product' END AS reject_reason
    FROM r LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON r.customer_id = c.customer_id
           LEFT JOIN (SELECT DISTINCT rep_id FROM sales_reps) s ON r.rep_id = s.rep_id
           LEFT JOIN (SELECT product_id, any_value(unit_price) AS unit_price FROM products GROUP BY 1) p
                  ON r.product_id = p.product_id
), a AS (
    SELECT *, row_number() OVER (ORDER BY request_id) AS pos FROM v WHERE reject_reason IS NULL
)
SELECT request_id, (SELECT max(order_id) FROM sales_orders) + pos AS order_id,
       (SELECT max(item_id) FROM order_items) + pos AS item_id, customer_id, rep_id, order_date, product_id,
       quantity, discount, unit_price, 'Pending' AS status, reject_reason
FROM a
UNION ALL
SELECT request_id, NULL, NULL, customer_id, rep_id, order_date, product_id, quantity, discount, NULL, NULL, reject_reason
FROM v WHERE reject_reason IS NOT NULL),
all_lines AS (
    SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items
    UNION ALL SELECT item_id, order_id, product_id, quantity, unit_price, discount FROM created WHERE item_id IS NOT NULL
),
sales_orders AS (
    SELECT * FROM merged
    UNION ALL SELECT order_id, customer_id, rep_id, order_date, NULL, status FROM created WHERE order_id IS NOT NULL
),
order_items AS (SELECT * FROM all_lines),
{fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), total AS (SELECT sum(revenue) AS revenue FROM dfact)
SELECT 'sales_orders' AS dataset, (SELECT count(*) FROM sales_orders) AS rows, NULL AS revenue
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), NULL
UNION ALL SELECT 'sales_raw', (SELECT count(*) FROM fact), (SELECT sum(revenue) FROM fact)
UNION ALL SELECT 'monthly_summary', (SELECT count(*) FROM (SELECT DISTINCT year, month FROM dfact)), revenue FROM total
UNION ALL SELECT 'category_summary', (SELECT count(*) FROM (SELECT DISTINCT category FROM dfact)), revenue FROM total
UNION ALL SELECT 'region_summary', (SELECT count(*) FROM (SELECT DISTINCT region_name FROM dfact)), revenue FROM total
UNION ALL SELECT 'product_summary', (SELECT count(*) FROM (SELECT DISTINCT product_name, category FROM dfact)), revenue FROM total
UNION ALL SELECT 'rep_summary', (SELECT count(*) FROM (SELECT DISTINCT rep_name, region_name FROM dfact)), revenue FROM total
UNION ALL SELECT 'segment_summary', (SELECT count(*) FROM (SELECT DISTINCT segment FROM dfact)), revenue FROM total
