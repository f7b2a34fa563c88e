WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), g AS (
    SELECT customer_name, segment, region_name, count(DISTINCT order_id) AS frequency, sum(revenue) AS monetary
    FROM dfact GROUP BY customer_name, segment, region_name
), b AS (SELECT min(monetary) AS lo, max(monetary) AS hi FROM g)
SELECT customer_name, segment, region_name, frequency, monetary,
       CASE WHEN monetary IS NULL THEN NULL
            WHEN lo = hi THEN 'Silver'
            WHEN 3 * (monetary - lo) <= hi - lo THEN 'Bronze'
            WHEN 3 * (monetary - lo) <= 2 * (hi - lo) THEN 'Silver'
            ELSE 'Gold' END AS rfm_tier
FROM g, b
