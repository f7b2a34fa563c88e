WITH cal AS (
    SELECT CAST(d AS DATE) AS date FROM (
        SELECT unnest(generate_series(CAST(make_date(year(min(order_date)), 1, 1) AS TIMESTAMP),
                                      CAST(make_date(year(max(order_date)), 12, 31) AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS d
        FROM sales_orders)
),
f AS (
    SELECT l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev, o.order_date IS NULL AS d, c.customer_id IS NULL AS c,
           s.rep_id IS NULL AS s, r.region_id IS NULL AS r, p.product_id IS NULL AS p
    FROM (SELECT DISTINCT * FROM order_items) l LEFT JOIN sales_orders o ON l.order_id = o.order_id
    LEFT JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN sales_reps s ON o.rep_id = s.rep_id
    LEFT JOIN sales_regions r ON c.region_id = r.region_id LEFT JOIN products p ON l.product_id = p.product_id
), x AS (
    SELECT 'date' AS dimension, (SELECT count(*) FROM cal) AS n, d AS unknown, rev FROM f
    UNION ALL SELECT 'customer', (SELECT count(*) FROM customers), c, rev FROM f
    UNION ALL SELECT 'rep', (SELECT count(*) FROM sales_reps), s, rev FROM f
    UNION ALL SELECT 'region', (SELECT count(*) FROM sales_regions), r, rev FROM f
    UNION ALL SELECT 'product', (SELECT count(*) FROM products), p, rev FROM f
)
SELECT dimension, any_value(n) + 1 AS members, count(*) AS lines, count(*) FILTER (WHERE unknown) AS unknown_lines,
       CAST(sum(rev) AS DECIMAL(38,4)) AS revenue, CAST(coalesce(sum(rev) FILTER (WHERE unknown), 0) AS DECIMAL(38,4)) AS unknown_revenue
FROM x GROUP BY dimension
