SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items
