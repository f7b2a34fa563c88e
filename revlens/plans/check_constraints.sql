SELECT 'sales_regions' AS table_name, 'primary_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT region_id, count(*) AS n FROM sales_regions WHERE region_id IS NOT NULL GROUP BY region_id)
UNION ALL
SELECT 'sales_regions', 'not_null:region_id', count(*) FILTER (WHERE region_id IS NULL) FROM sales_regions
UNION ALL
SELECT 'sales_regions', 'not_null:region_name', count(*) FILTER (WHERE region_name IS NULL) FROM sales_regions
UNION ALL
SELECT 'sales_regions', 'not_null:country', count(*) FILTER (WHERE country IS NULL) FROM sales_regions
UNION ALL
SELECT 'sales_regions', 'length:region_name', count(*) FILTER (WHERE length(region_name) > 50) FROM sales_regions
UNION ALL
SELECT 'sales_regions', 'length:country', count(*) FILTER (WHERE length(country) > 50) FROM sales_regions
UNION ALL
SELECT 'products' AS table_name, 'primary_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT product_id, count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL
SELECT 'products', 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null:product_name', count(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null:category', count(*) FILTER (WHERE category IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null:unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM products
UNION ALL
SELECT 'products', 'not_null:unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM products
UNION ALL
SELECT 'products', 'length:product_name', count(*) FILTER (WHERE length(product_name) > 100) FROM products
UNION ALL
SELECT 'products', 'length:category', count(*) FILTER (WHERE length(category) > 50) FROM products
UNION ALL
SELECT 'products', 'length:sub_category', count(*) FILTER (WHERE length(sub_category) > 50) FROM products
UNION ALL
SELECT 'customers' AS table_name, 'primary_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT customer_id, count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL
SELECT 'customers', 'not_null:customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'not_null:customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'not_null:segment', count(*) FILTER (WHERE segment IS NULL) FROM customers
UNION ALL
SELECT 'customers', 'enum:segment', count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('Consumer', 'Corporate', 'Small Business')) FROM customers
UNION ALL
SELECT 'customers', 'length:customer_name', count(*) FILTER (WHERE length(customer_name) > 100) FROM customers
UNION ALL
SELECT 'customers', 'length:email', count(*) FILTER (WHERE length(email) > 100) FROM customers
UNION ALL
SELECT 'customers', 'length:city', count(*) FILTER (WHERE length(city) > 50) FROM customers
UNION ALL
SELECT 'sales_reps' AS table_name, 'primary_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT rep_id, count(*) AS n FROM sales_reps WHERE rep_id IS NOT NULL GROUP BY rep_id)
UNION ALL
SELECT 'sales_reps', 'not_null:rep_id', count(*) FILTER (WHERE rep_id IS NULL) FROM sales_reps
UNION ALL
SELECT 'sales_reps', 'not_null:rep_name', count(*) FILTER (WHERE rep_name IS NULL) FROM sales_reps
UNION ALL
SELECT 'sales_reps', 'length:rep_name', count(*) FILTER (WHERE length(rep_name) > 100) FROM sales_reps
UNION ALL
SELECT 'sales_orders' AS table_name, 'primary_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT order_id, count(*) AS n FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL
SELECT 'sales_orders', 'not_null:order_id', count(*) FILTER (WHERE order_id IS NULL) FROM sales_orders
UNION ALL
SELECT 'sales_orders', 'not_null:customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM sales_orders
UNION ALL
SELECT 'sales_orders', 'not_null:order_date', count(*) FILTER (WHERE order_date IS NULL) FROM sales_orders
UNION ALL
SELECT 'sales_orders', 'enum:status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Delivered', 'Pending', 'Cancelled', 'Returned')) FROM sales_orders
UNION ALL
SELECT 'order_items' AS table_name, 'primary_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT item_id, count(*) AS n FROM order_items WHERE item_id IS NOT NULL GROUP BY item_id)
UNION ALL
SELECT 'order_items', 'not_null:item_id', count(*) FILTER (WHERE item_id IS NULL) FROM order_items
UNION ALL
SELECT 'order_items', 'not_null:order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL
SELECT 'order_items', 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL
SELECT 'order_items', 'not_null:quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_items
UNION ALL
SELECT 'order_items', 'not_null:unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM order_items
UNION ALL
SELECT 'monthly_targets' AS table_name, 'primary_key' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT target_id, count(*) AS n FROM monthly_targets WHERE target_id IS NOT NULL GROUP BY target_id)
UNION ALL
SELECT 'monthly_targets', 'not_null:target_id', count(*) FILTER (WHERE target_id IS NULL) FROM monthly_targets
UNION ALL
SELECT 'monthly_targets', 'not_null:region_id', count(*) FILTER (WHERE region_id IS NULL) FROM monthly_targets
UNION ALL
SELECT 'monthly_targets', 'not_null:year', count(*) FILTER (WHERE year IS NULL) FROM monthly_targets
UNION ALL
SELECT 'monthly_targets', 'not_null:month', count(*) FILTER (WHERE month IS NULL) FROM monthly_targets
UNION ALL
SELECT 'monthly_targets', 'not_null:target_revenue', count(*) FILTER (WHERE target_revenue IS NULL) FROM monthly_targets
UNION ALL
SELECT 'customers', 'foreign_key:region_id', count(*) FROM customers c WHERE c.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_regions p WHERE p.region_id = c.region_id)
UNION ALL
SELECT 'sales_reps', 'foreign_key:region_id', count(*) FROM sales_reps c WHERE c.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_regions p WHERE p.region_id = c.region_id)
UNION ALL
SELECT 'monthly_targets', 'foreign_key:region_id', count(*) FROM monthly_targets c WHERE c.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_regions p WHERE p.region_id = c.region_id)
UNION ALL
SELECT 'sales_orders', 'foreign_key:customer_id', count(*) FROM sales_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'sales_orders', 'foreign_key:rep_id', count(*) FROM sales_orders c WHERE c.rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_reps p WHERE p.rep_id = c.rep_id)
UNION ALL
SELECT 'order_items', 'foreign_key:order_id', count(*) FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_items', 'foreign_key:product_id', count(*) FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
