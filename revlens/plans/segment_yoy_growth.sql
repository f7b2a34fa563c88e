WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
dln AS (
    SELECT l.item_id, l.order_id, o.customer_id, o.rep_id, o.order_date,
           l.quantity * l.unit_price * (1 - l.discount) AS rev
    FROM lines l JOIN sales_orders o ON l.order_id = o.order_id
    WHERE o.status = 'Delivered'
), y AS (
    SELECT c.segment, CAST(year(d.order_date) AS INTEGER) AS yr, CAST(round(sum(d.rev), 2) AS DECIMAL(38,2)) AS revenue
    FROM customers c JOIN dln d ON c.customer_id = d.customer_id GROUP BY 1, 2
), p AS (
    SELECT segment, yr, revenue, lag(revenue) OVER (PARTITION BY segment ORDER BY yr) AS prev_year_revenue FROM y
)
SELECT segment, yr, revenue, prev_year_revenue,
       CAST(sign(CAST((revenue - prev_year_revenue) * 10000 AS HUGEINT)) * sign(CAST((prev_year_revenue) * 10000 AS HUGEINT)) * ((abs(CAST((revenue - prev_year_revenue) * 10000 AS HUGEINT)) * 20000 + abs(CAST((prev_year_revenue) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((prev_year_revenue) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS yoy_growth_pct
FROM p
