WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered')
SELECT item_id, CAST(discount * 100 AS DECIMAL(6,2)) AS discount_pct, margin_pct, revenue FROM dfact
