WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT month, month_name, count(*) FILTER (WHERE status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE status = 'Pending') AS pending,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'Returned') AS returned
FROM fact GROUP BY month, month_name
