-- The sales fact, for statements over it: fact has its rows.
lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
fact_raw AS (
    SELECT l.item_id, o.order_id, o.order_date, o.status, c.customer_id, c.customer_name, c.segment, c.city,
           r.region_name, s.rep_id, s.rep_name, p.product_id, p.product_name, p.category, p.sub_category,
           l.quantity, l.unit_price, l.discount, p.unit_cost,
           l.quantity * l.unit_price * (1 - l.discount) AS rev, l.quantity * p.unit_cost AS cst
    FROM lines l
    JOIN sales_orders o ON l.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN sales_regions r ON c.region_id = r.region_id
    JOIN sales_reps s ON o.rep_id = s.rep_id
    JOIN products p ON l.product_id = p.product_id
),
fact AS (
    SELECT item_id, order_id, order_date, CAST(year(order_date) AS INTEGER) AS year,
           CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%b') AS month_name,
           CAST(quarter(order_date) AS INTEGER) AS quarter, status, customer_id, customer_name, segment, city,
           region_name, rep_id, rep_name, product_id, product_name, category, sub_category, quantity, unit_price,
           discount, unit_cost,
           CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(cst, 2) AS DECIMAL(38,2)) AS cost,
           CAST(round(rev - cst, 2) AS DECIMAL(38,2)) AS profit, CAST(sign(CAST((rev - cst) * 10000 AS HUGEINT)) * sign(CAST((rev) * 10000 AS HUGEINT)) * ((abs(CAST((rev - cst) * 10000 AS HUGEINT)) * 20000 + abs(CAST((rev) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((rev) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS margin_pct
    FROM fact_raw
)
