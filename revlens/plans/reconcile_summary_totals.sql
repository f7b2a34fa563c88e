WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), total AS (SELECT sum(revenue) AS r FROM dfact)
SELECT s.summary, CAST(s.r AS DECIMAL(38,2)) AS summary_revenue, CAST(total.r AS DECIMAL(38,2)) AS fact_revenue,
       coalesce(s.r = total.r, s.r IS NULL AND total.r IS NULL) AS matches
FROM (
    SELECT 'monthly_summary' AS summary, (SELECT sum(r) FROM (SELECT sum(revenue) AS r FROM dfact GROUP BY year, month, month_name)) AS r
    UNION ALL SELECT 'category_summary', (SELECT sum(r) FROM (SELECT sum(revenue) AS r FROM dfact GROUP BY category))
    UNION ALL SELECT 'region_summary', (SELECT sum(r) FROM (SELECT sum(revenue) AS r FROM dfact GROUP BY region_name))
    UNION ALL SELECT 'product_summary', (SELECT sum(r) FROM (SELECT sum(revenue) AS r FROM dfact GROUP BY product_name, category))
    UNION ALL SELECT 'rep_summary', (SELECT sum(r) FROM (SELECT sum(revenue) AS r FROM dfact GROUP BY rep_name, region_name))
    UNION ALL SELECT 'segment_summary', (SELECT sum(r) FROM (SELECT sum(revenue) AS r FROM dfact GROUP BY segment))
    UNION ALL SELECT 'monthly_kpi', (SELECT sum(r) FROM (SELECT sum(revenue) AS r FROM dfact GROUP BY year, month, month_name, region_name))
) s, total
