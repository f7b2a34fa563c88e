WITH cal AS (
    SELECT CAST(d AS DATE) AS date FROM (
        SELECT unnest(generate_series(CAST(make_date(year(min(order_date)), 1, 1) AS TIMESTAMP),
                                      CAST(make_date(year(max(order_date)), 12, 31) AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS d
        FROM sales_orders)
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, strftime(date, '%b') AS month_name
FROM cal
