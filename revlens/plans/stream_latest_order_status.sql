WITH c AS (SELECT DISTINCT * FROM order_status_changes WHERE status IS NOT NULL)
SELECT order_id, status, ship_date, changed_at, change_id FROM c
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
