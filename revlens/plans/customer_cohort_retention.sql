WITH o AS (
    SELECT order_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m,
           min(CAST(date_trunc('month', order_date) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales_orders WHERE status = 'Delivered'
), spent AS (
    SELECT order_id, sum(quantity * unit_price * (1 - discount)) AS rev FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
), size AS (SELECT cohort_month, count(DISTINCT customer_id) AS n FROM o GROUP BY 1)
SELECT o.cohort_month, CAST(datediff('month', o.cohort_month, m) AS INTEGER) AS months_since, any_value(n) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(n) * 100 AS retention_pct,
       CAST(coalesce(sum(rev), 0) AS DECIMAL(38,4)) AS revenue
FROM o LEFT JOIN spent USING (order_id) JOIN size USING (cohort_month) GROUP BY o.cohort_month, m
