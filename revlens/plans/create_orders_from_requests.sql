WITH r AS (SELECT DISTINCT * FROM order_requests), v AS (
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
FROM v WHERE reject_reason IS NOT NULL
