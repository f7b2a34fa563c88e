WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items)
SELECT l.*, CASE WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'unknown_product' END AS reason
FROM lines l LEFT JOIN (SELECT DISTINCT order_id FROM sales_orders) o ON l.order_id = o.order_id
             LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON l.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL
