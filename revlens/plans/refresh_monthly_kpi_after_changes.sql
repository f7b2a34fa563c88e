WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
c AS (SELECT DISTINCT * FROM order_status_changes WHERE status IS NOT NULL),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1),
o AS (
    SELECT o.order_id, o.customer_id, o.rep_id, o.order_date,
           CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE o.status END AS status
    FROM sales_orders o LEFT JOIN w ON o.order_id = w.order_id
),
f AS (
    SELECT o.order_id, o.order_date, r.region_name,
           CAST(round(l.quantity * l.unit_price * (1 - l.discount), 2) AS DECIMAL(38,2)) AS revenue,
           CAST(round(l.quantity * p.unit_cost, 2) AS DECIMAL(38,2)) AS cost,
           CAST(round(l.quantity * l.unit_price * (1 - l.discount) - l.quantity * p.unit_cost, 2) AS DECIMAL(38,2)) AS profit
    FROM lines l JOIN o ON l.order_id = o.order_id JOIN customers cu ON o.customer_id = cu.customer_id
    JOIN sales_regions r ON cu.region_id = r.region_id JOIN sales_reps s ON o.rep_id = s.rep_id
    JOIN products p ON l.product_id = p.product_id
    WHERE o.status = 'Delivered'
)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       strftime(min(order_date), '%b') AS month_name, region_name, count(DISTINCT order_id) AS orders,
       sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit,
       CAST(sign(CAST((sum(profit)) * 10000 AS HUGEINT)) * sign(CAST((sum(revenue)) * 10000 AS HUGEINT)) * ((abs(CAST((sum(profit)) * 10000 AS HUGEINT)) * 20000 + abs(CAST((sum(revenue)) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((sum(revenue)) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS margin_pct
FROM f GROUP BY 1, 2, region_name
