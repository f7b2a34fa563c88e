WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars),
v AS (
    SELECT 'sales_regions' AS table_name, region_id AS row_id, unnest(['region_name', 'country']) AS column_name, unnest([region_name, country]) AS old_value FROM sales_regions
    UNION ALL SELECT 'products', product_id, unnest(['product_name', 'category', 'sub_category']), unnest([product_name, category, sub_category]) FROM products
    UNION ALL SELECT 'customers', customer_id, unnest(['customer_name', 'segment', 'city', 'email']), unnest([customer_name, segment, city, email]) FROM customers
    UNION ALL SELECT 'sales_reps', rep_id, 'rep_name', rep_name FROM sales_reps
    UNION ALL SELECT 'sales_orders', order_id, 'status', status FROM sales_orders
), t AS (
    SELECT v.*, trim(old_value, chars) AS trimmed, translate(trim(old_value, chars), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM v, ws
), usual AS (
    SELECT key, trimmed FROM (SELECT key, trimmed, count(*) AS n FROM t WHERE column_name = 'category' GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, trimmed) = 1
), known AS (
    SELECT * FROM (VALUES ('segment', 'Consumer'), ('segment', 'Corporate'), ('segment', 'Small Business'), ('status', 'Delivered'),
                          ('status', 'Pending'), ('status', 'Cancelled'), ('status', 'Returned')) AS k(column_name, spelling)
    UNION ALL SELECT 'category', trimmed FROM usual
), cleaned AS (
    SELECT t.*, coalesce(spelling, trimmed) AS new_value
    FROM t LEFT JOIN known k ON t.column_name = k.column_name AND t.key = translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT table_name, row_id, column_name, old_value, new_value FROM cleaned WHERE old_value <> new_value
