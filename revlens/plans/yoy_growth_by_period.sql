WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), cal AS (
    SELECT CAST(d AS DATE) AS date FROM (
        SELECT unnest(generate_series(CAST(make_date(year(min(order_date)), 1, 1) AS TIMESTAMP),
                                      CAST(make_date(year(max(order_date)), 12, 31) AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS d
        FROM sales_orders)
), m AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM cal),
r AS (
    SELECT year(o.order_date) AS year, month(o.order_date) AS month, sum(ml.rev) AS rev
    FROM ml JOIN sales_orders o ON ml.order_id = o.order_id GROUP BY 1, 2
)
SELECT m.year, m.month, CAST(coalesce(a.rev, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(b.rev, 0) AS DECIMAL(38,4)) AS prev_year_revenue,
       coalesce(CAST(coalesce(a.rev, 0) - coalesce(b.rev, 0) AS DOUBLE) / nullif(CAST(coalesce(b.rev, 0) AS DOUBLE), 0), 0) * 100
           AS yoy_growth_pct
FROM m LEFT JOIN r a ON a.year = m.year AND a.month = m.month
       LEFT JOIN r b ON b.year = m.year - 1 AND b.month = m.month
