WITH lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_items),
ml AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev,
           coalesce(l.quantity * p.unit_cost, 0) AS cst
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
), n AS (SELECT region_id, count(DISTINCT customer_id) AS n FROM customers GROUP BY 1),
v AS (
    SELECT c.region_id, sum(ml.rev) AS rev
    FROM ml JOIN sales_orders o ON ml.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
    GROUP BY 1
)
SELECT r.region_id, r.region_name, CAST(coalesce(n.n, 0) AS BIGINT) AS unique_customers,
       CAST(coalesce(v.rev, 0) AS DECIMAL(38,4)) AS total_revenue,
       coalesce(CAST(coalesce(v.rev, 0) AS DOUBLE) / nullif(coalesce(n.n, 0), 0), 0) AS revenue_per_customer
FROM sales_regions r LEFT JOIN n ON r.region_id = n.region_id LEFT JOIN v ON r.region_id = v.region_id
