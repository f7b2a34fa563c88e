WITH cal AS (
    SELECT CAST(d AS DATE) AS date FROM (
        SELECT unnest(generate_series(CAST(make_date(year(min(order_date)), 1, 1) AS TIMESTAMP),
                                      CAST(make_date(year(max(order_date)), 12, 31) AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS d
        FROM sales_orders)
),
periods AS (SELECT DISTINCT year(date) AS year, quarter(date) AS quarter, month(date) AS month FROM cal),
sold AS (
    SELECT year(o.order_date) AS year, month(o.order_date) AS month, sum(l.quantity * l.unit_price * (1 - coalesce(l.discount, 0))) AS rev,
           sum(coalesce(l.quantity * p.unit_cost, 0)) AS cst
    FROM (SELECT DISTINCT * FROM order_items) l JOIN sales_orders o ON l.order_id = o.order_id LEFT JOIN products p ON l.product_id = p.product_id
    GROUP BY 1, 2
), placed AS (SELECT year(order_date) AS year, month(order_date) AS month, count(DISTINCT order_id) AS n FROM sales_orders GROUP BY 1, 2),
m AS (
    SELECT p.*, coalesce(rev, 0) AS rev, coalesce(cst, 0) AS cst, coalesce(n, 0) AS n
    FROM periods p LEFT JOIN sold USING (year, month) LEFT JOIN placed USING (year, month)
), g AS (
    SELECT 'year' AS grain, year, NULL AS quarter, NULL AS month, sum(rev) AS rev, sum(cst) AS cst, sum(n) AS n FROM m GROUP BY year
    UNION ALL SELECT 'quarter', year, quarter, NULL, sum(rev), sum(cst), sum(n) FROM m GROUP BY year, quarter
    UNION ALL SELECT 'month', year, quarter, month, rev, cst, n FROM m
)
SELECT a.grain, CAST(a.year AS INTEGER) AS year, CAST(a.quarter AS INTEGER) AS quarter, CAST(a.month AS INTEGER) AS month,
       CAST(a.rev AS DECIMAL(38,4)) AS total_revenue, CAST(a.rev - a.cst AS DECIMAL(38,4)) AS gross_profit,
       coalesce(CAST(a.rev - a.cst AS DOUBLE) / nullif(CAST(a.rev AS DOUBLE), 0), 0) * 100 AS profit_margin_pct,
       CAST(a.n AS BIGINT) AS total_orders, coalesce(CAST(a.rev AS DOUBLE) / nullif(a.n, 0), 0) AS avg_order_value,
       CAST(coalesce(b.rev, 0) AS DECIMAL(38,4)) AS prev_year_revenue,
       coalesce(CAST(a.rev - coalesce(b.rev, 0) AS DOUBLE) / nullif(CAST(b.rev AS DOUBLE), 0), 0) * 100 AS yoy_growth_pct
FROM g a LEFT JOIN g b ON a.grain = b.grain AND a.year = b.year + 1 AND a.quarter IS NOT DISTINCT FROM b.quarter
     AND a.month IS NOT DISTINCT FROM b.month
