WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT 'sales_raw' AS dataset, (SELECT count(*) FROM fact) AS rows
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'regions', (SELECT count(*) FROM sales_regions)
UNION ALL SELECT 'sales_reps', (SELECT count(*) FROM sales_reps)
