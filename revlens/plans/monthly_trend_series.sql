WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), s AS (
    SELECT year, month, month_name, sum(revenue) AS revenue, sum(profit) AS profit
    FROM dfact GROUP BY year, month, month_name
)
SELECT year, month, month_name, 'revenue' AS series, CAST(revenue AS DOUBLE) / 100000 AS value FROM s
UNION ALL
SELECT year, month, month_name, 'profit', CAST(profit AS DOUBLE) / 100000 FROM s
