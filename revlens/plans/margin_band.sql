WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), s AS (SELECT product_id, sum(rev) AS rev, sum(cst) AS cst FROM ml GROUP BY 1),
p AS (SELECT p.product_id, coalesce(s.rev, 0) AS rev, coalesce(s.cst, 0) AS cst FROM products p LEFT JOIN s USING (product_id))
SELECT product_id,
       coalesce(CAST(rev - cst AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0), 0) * 100 AS profit_margin_pct,
       CASE WHEN rev <> 0 AND (rev - cst) / rev * 100 >= 40 THEN '#43E97B'
            WHEN rev <> 0 AND (rev - cst) / rev * 100 >= 25 THEN '#F7971E'
            ELSE '#FF6584' END AS margin_color
FROM p
