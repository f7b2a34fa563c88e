WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT 'sales_regions' AS name, (SELECT count(*) FROM sales_regions) AS rows
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'sales_reps', (SELECT count(*) FROM sales_reps)
UNION ALL SELECT 'sales_orders', (SELECT count(*) FROM sales_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'monthly_targets', (SELECT count(*) FROM monthly_targets)
UNION ALL SELECT 'vw_sales_fact', (SELECT count(*) FROM fact)
UNION ALL SELECT 'vw_monthly_kpi', (SELECT count(*) FROM (SELECT DISTINCT year, month, month_name, region_name FROM dfact))
UNION ALL SELECT 'vw_product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_name, category, sub_category FROM dfact))
UNION ALL SELECT 'vw_customer_rfm', (SELECT count(*) FROM (SELECT DISTINCT customer_name, segment, region_name FROM dfact))
