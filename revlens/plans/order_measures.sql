WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), h AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           count(DISTINCT order_id) AS total_orders, count(*) AS n,
           count(*) FILTER (WHERE status = 'Cancelled') AS cancelled, count(*) FILTER (WHERE status = 'Returned') AS returned
    FROM sales_orders GROUP BY 1, 2
), r AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, sum(ml.rev) AS rev
    FROM ml JOIN sales_orders o ON ml.order_id = o.order_id GROUP BY 1, 2
)
SELECT h.year, h.month, h.total_orders,
       coalesce(CAST(coalesce(r.rev, 0) AS DOUBLE) / nullif(h.total_orders, 0), 0) AS avg_order_value,
       coalesce(CAST(h.cancelled AS DOUBLE) / nullif(h.n, 0), 0) * 100 AS cancellation_rate_pct,
       coalesce(CAST(h.returned AS DOUBLE) / nullif(h.n, 0), 0) * 100 AS return_rate_pct
FROM h LEFT JOIN r ON h.year = r.year AND h.month = r.month
