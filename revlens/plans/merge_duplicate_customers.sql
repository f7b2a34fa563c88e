WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars),
k AS (SELECT c.*, nullif(translate(trim(email, chars), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS address FROM customers c, ws),
g AS (SELECT *, CASE WHEN address IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY address) END AS kept_id FROM k),
o AS (SELECT kept_id, count(*) AS orders FROM sales_orders JOIN g USING (customer_id) GROUP BY 1)
SELECT g.kept_id AS customer_id, arg_min(customer_name, customer_id) AS customer_name, arg_min(segment, customer_id) AS segment,
       arg_min(region_id, customer_id) AS region_id, arg_min(city, customer_id) AS city, arg_min(email, customer_id) AS email,
       arg_min(joined_date, customer_id) AS joined_date, count(*) AS merged_rows, coalesce(any_value(o.orders), 0) AS orders
FROM g LEFT JOIN o ON g.kept_id = o.kept_id GROUP BY g.kept_id
