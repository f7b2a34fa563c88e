WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT 'sales_data' AS dataset, (SELECT count(*) FROM fact) AS rows
UNION ALL SELECT 'headline_kpis', 1
UNION ALL SELECT 'monthly_summary', (SELECT count(*) FROM (SELECT DISTINCT year, month, month_name FROM dfact))
UNION ALL SELECT 'category_totals', (SELECT count(*) + 1 FROM (SELECT DISTINCT category FROM dfact))
UNION ALL SELECT 'region_ranking', (SELECT count(*) FROM (SELECT DISTINCT region_name FROM dfact))
UNION ALL SELECT 'rep_medals', (SELECT count(*) FROM (SELECT DISTINCT rep_name, region_name FROM dfact))
UNION ALL SELECT 'product_ranking', (SELECT least(count(*), 15) FROM (SELECT DISTINCT product_name, category FROM dfact))
UNION ALL SELECT 'customer_tiers', (SELECT count(*) FROM (SELECT DISTINCT customer_name, segment, region_name FROM dfact))
