WITH {fact},
dfact AS (SELECT * FROM fact WHERE status = 'Delivered'), x AS (SELECT discount, margin_pct FROM dfact WHERE discount IS NOT NULL AND margin_pct IS NOT NULL),
r AS (
    SELECT CASE WHEN count(*) >= 2 AND var_samp(discount) > 0 AND var_samp(margin_pct) > 0
                THEN CAST(round(corr(discount, margin_pct), 3) AS DECIMAL(38,3)) END AS r
    FROM x
)
SELECT r, CASE WHEN r < 0 THEN 'Negative' WHEN r >= 0 THEN 'Positive' END AS label FROM r
