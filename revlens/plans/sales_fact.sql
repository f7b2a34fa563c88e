WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT item_id, order_id, order_date, year, month, month_name, quarter, status, customer_id, customer_name, segment,
       city, region_name, rep_id, rep_name, product_id, product_name, category, sub_category, quantity, unit_price,
       discount, unit_cost, revenue, cost, profit, margin_pct
FROM fact
