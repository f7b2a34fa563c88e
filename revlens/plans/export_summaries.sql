WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT 'monthly_summary' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT year, month, month_name FROM dfact)) AS rows
UNION ALL SELECT 'category_summary', (SELECT count(*) FROM (SELECT DISTINCT category FROM dfact))
UNION ALL SELECT 'region_summary', (SELECT count(*) FROM (SELECT DISTINCT region_name FROM dfact))
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_name, category FROM dfact))
UNION ALL SELECT 'rep_performance', (SELECT count(*) FROM (SELECT DISTINCT rep_name, region_name FROM dfact))
UNION ALL SELECT 'segment_summary', (SELECT count(*) FROM (SELECT DISTINCT segment FROM dfact))
