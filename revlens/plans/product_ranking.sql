WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), g AS (
    SELECT product_name, category, sum(revenue) AS revenue, sum(profit) AS profit, CAST(sum(quantity) AS BIGINT) AS units
    FROM dfact GROUP BY product_name, category
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST,
                               category ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, category, revenue, profit, units
FROM g ORDER BY rank LIMIT 15
