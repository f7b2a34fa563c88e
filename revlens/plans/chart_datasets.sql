WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT 'monthly_trend' AS dataset, (SELECT 2 * count(*) FROM (SELECT DISTINCT year, month, month_name FROM dfact)) AS rows
UNION ALL SELECT 'category', (SELECT count(*) FROM (SELECT DISTINCT category FROM dfact))
UNION ALL SELECT 'region_share', (SELECT count(*) FROM (SELECT DISTINCT region_name FROM dfact))
UNION ALL SELECT 'top_products', (SELECT least(count(*), 10) FROM (SELECT DISTINCT product_name, category FROM dfact))
UNION ALL SELECT 'reps', (SELECT count(*) FROM (SELECT DISTINCT rep_name, region_name FROM dfact))
UNION ALL SELECT 'segments', (SELECT count(*) FROM (SELECT DISTINCT segment FROM dfact))
UNION ALL SELECT 'discount_margin', (SELECT count(*) FROM dfact)
UNION ALL SELECT 'status_by_month', (SELECT count(*) FROM (SELECT DISTINCT month FROM fact))
