WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT product_name, category, sum(revenue) AS revenue, sum(profit) AS profit, CAST(sum(quantity) AS BIGINT) AS units
FROM dfact GROUP BY product_name, category
