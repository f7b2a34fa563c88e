WITH s AS (
    SELECT year(o.order_date) AS year, p.product_id, p.category, sum(l.quantity) AS units, sum(l.quantity * l.unit_price * (1 - l.discount)) AS rev
    FROM (SELECT DISTINCT * FROM order_items) l JOIN sales_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
    WHERE o.status = 'Delivered' AND l.discount IS NOT NULL GROUP BY ALL
), y AS (SELECT year, lag(year) OVER (ORDER BY year) AS last_year FROM (SELECT DISTINCT year FROM s)),
b AS (
    SELECT year, category, product_id, max(units) FILTER (WHERE now) AS u, max(rev) FILTER (WHERE now) AS r,
           max(units) FILTER (WHERE NOT now) AS pu, max(rev) FILTER (WHERE NOT now) AS pr
    FROM (SELECT y.year, true AS now, category, product_id, units, rev FROM s JOIN y ON s.year = y.year WHERE last_year IS NOT NULL
          UNION ALL SELECT y.year, false, category, product_id, units, rev FROM s JOIN y ON s.year = y.last_year)
    GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, category, CAST(coalesce(sum(r), 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(sum(pr), 0) AS DECIMAL(38,4)) AS prev_revenue,
       coalesce(sum((CAST(r AS DOUBLE) / u - CAST(pr AS DOUBLE) / pu) * u) FILTER (WHERE u > 0 AND pu > 0), 0) AS price_effect,
       coalesce(sum((u - pu) * (CAST(pr AS DOUBLE) / pu)) FILTER (WHERE u > 0 AND pu > 0), 0) AS volume_effect,
       coalesce(sum(CAST(coalesce(r, 0) - coalesce(pr, 0) AS DOUBLE)) FILTER (WHERE NOT coalesce(u > 0 AND pu > 0, false)), 0) AS range_effect
FROM b GROUP BY year, category
