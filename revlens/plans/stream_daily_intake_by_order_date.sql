WITH r AS (SELECT DISTINCT * FROM order_requests), v AS (
    SELECT r.*, p.unit_price,
           c.customer_id IS NOT NULL AND (r.rep_id IS NULL OR s.rep_id IS NOT NULL) AND p.product_id IS NOT NULL AS ok
    FROM r LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON r.customer_id = c.customer_id
           LEFT JOIN (SELECT DISTINCT rep_id FROM sales_reps) s ON r.rep_id = s.rep_id
           LEFT JOIN (SELECT product_id, any_value(unit_price) AS unit_price FROM products GROUP BY 1) p
                  ON r.product_id = p.product_id
)
SELECT order_date, count(DISTINCT request_id) AS requests, count(*) FILTER (WHERE ok) AS accepted,
       CAST(round(sum(quantity * unit_price * (1 - discount)) FILTER (WHERE ok), 2) AS DECIMAL(38,2)) AS requested_revenue
FROM v GROUP BY order_date
