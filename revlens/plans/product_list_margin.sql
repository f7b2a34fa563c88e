SELECT product_id, product_name, category, sub_category, unit_cost, unit_price,
       CAST(sign(CAST((unit_price - unit_cost) * 10000 AS HUGEINT)) * sign(CAST((unit_price) * 10000 AS HUGEINT)) * ((abs(CAST((unit_price - unit_cost) * 10000 AS HUGEINT)) * 2000 + abs(CAST((unit_price) * 10000 AS HUGEINT))) // NULLIF(2 * abs(CAST((unit_price) * 10000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.1 AS margin_pct
FROM products
