WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), x AS (
    SELECT p.category, p.sub_category, p.product_name, ml.rev, ml.cst
    FROM ml JOIN products p ON ml.product_id = p.product_id
), g AS (
    SELECT category, sub_category, product_name, sum(rev) AS rev, sum(cst) AS cst,
           grouping(category, sub_category, product_name) AS gid
    FROM x GROUP BY ROLLUP (category, sub_category, product_name)
)
SELECT CAST(CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       category, sub_category, product_name, CAST(rev AS DECIMAL(38,4)) AS total_revenue,
       CAST(cst AS DECIMAL(38,4)) AS total_cost, CAST(rev - cst AS DECIMAL(38,4)) AS gross_profit,
       coalesce(CAST(rev - cst AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0), 0) * 100 AS profit_margin_pct
FROM g
