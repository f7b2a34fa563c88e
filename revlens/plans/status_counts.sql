WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT status, count(*) AS lines FROM fact GROUP BY status
