WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), g AS (
    SELECT rep_name, region_name, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
    FROM dfact GROUP BY rep_name, region_name
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, rep_name ASC NULLS LAST,
                                   region_name ASC NULLS LAST) AS INTEGER) AS rank, *
    FROM g
)
SELECT rank, rep_name, region_name, orders, revenue,
       CASE rank WHEN 1 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Bronze' END AS medal
FROM r
