WITH held AS (
    SELECT DISTINCT i.order_id, i.product_id FROM order_items i
    WHERE i.order_id IN (SELECT order_id FROM sales_orders WHERE status = 'Delivered') AND i.product_id IN (SELECT product_id FROM products)
), n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), best AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank FROM pairs QUALIFY rank <= 5
)
SELECT b.product_id, CAST(rank AS INTEGER) AS rank, companion_id, orders_together, orders_together / x.orders AS confidence,
       (orders_together / x.orders) / (y.orders / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM best b JOIN n x ON b.product_id = x.product_id JOIN n y ON b.companion_id = y.product_id
