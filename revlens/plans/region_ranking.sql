WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), g AS (
    SELECT region_name, sum(revenue) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS orders
    FROM dfact GROUP BY region_name
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, region_name ASC NULLS LAST) AS INTEGER) AS rank,
       region_name, revenue, profit, orders
FROM g
