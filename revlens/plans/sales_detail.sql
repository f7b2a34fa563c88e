WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT order_id, order_date, year, month_name, quarter, status, customer_name, segment, city, region_name, rep_name,
       product_name, category, quantity, unit_price, discount, revenue, cost, profit, margin_pct
FROM fact
