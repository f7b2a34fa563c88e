WITH e AS (
    SELECT order_id, changed_at, arg_max(status, change_id) AS status FROM (SELECT DISTINCT * FROM order_status_changes)
    WHERE status IS NOT NULL AND order_id IN (SELECT order_id FROM sales_orders) GROUP BY order_id, changed_at
    UNION ALL SELECT order_id, NULL, status FROM sales_orders
), s AS (
    SELECT *, lag(status) OVER w AS before FROM e WINDOW w AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
)
SELECT order_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST) AS valid_to, status
FROM s WHERE changed_at IS NULL OR before IS DISTINCT FROM status
