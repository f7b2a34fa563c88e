WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), x AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, o.status,
           ml.rev, ml.cst
    FROM ml JOIN sales_orders o ON ml.order_id = o.order_id
)
SELECT year, month, CAST(sum(rev) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(cst) AS DECIMAL(38,4)) AS total_cost,
       CAST(sum(rev) - sum(cst) AS DECIMAL(38,4)) AS gross_profit,
       coalesce(CAST(sum(rev) - sum(cst) AS DOUBLE) / nullif(CAST(sum(rev) AS DOUBLE), 0), 0) * 100 AS profit_margin_pct,
       CAST(coalesce(sum(rev) FILTER (WHERE status = 'Delivered'), 0) AS DECIMAL(38,4)) AS delivered_revenue,
       CAST(coalesce(sum(rev - cst) FILTER (WHERE status = 'Delivered'), 0) AS DECIMAL(38,4)) AS delivered_profit
FROM x GROUP BY year, month
