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
), d AS (SELECT o.order_date AS day, sum(ml.rev) AS rev FROM ml JOIN sales_orders o ON ml.order_id = o.order_id GROUP BY 1),
s AS (
    SELECT cal.date,
           date_trunc('month', cal.date - INTERVAL 1 MONTH) AS p_start,
           CASE WHEN cal.date = last_day(cal.date) THEN last_day(cal.date - INTERVAL 1 MONTH)
                ELSE least(CAST(cal.date - INTERVAL 1 MONTH AS DATE), last_day(cal.date - INTERVAL 1 MONTH)) END AS p_end
    FROM cal
), v AS (
    SELECT s.date,
           coalesce((SELECT sum(rev) FROM d WHERE d.day BETWEEN date_trunc('month', s.date) AND s.date), 0) AS mtd,
           coalesce((SELECT sum(rev) FROM d WHERE d.day BETWEEN s.p_start AND s.p_end), 0) AS pmtd
    FROM s
)
SELECT date, CAST(mtd AS DECIMAL(38,4)) AS revenue_mtd, CAST(pmtd AS DECIMAL(38,4)) AS revenue_pmtd,
       coalesce(CAST(mtd - pmtd AS DOUBLE) / nullif(CAST(pmtd AS DOUBLE), 0), 0) * 100 AS mom_growth_pct
FROM v
