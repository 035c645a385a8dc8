-- date_dimension: calendar of whole years spanning the UTC dates of the core orders.
WITH b AS (
    SELECT date_trunc('year', min(CAST(timezone('UTC', "timestamp") AS DATE))) AS lo,
           date_trunc('year', max(CAST(timezone('UTC', "timestamp") AS DATE))) + INTERVAL 1 YEAR AS hi
    FROM shop_orders_core
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b
)
SELECT date_day,
       CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week_num,
       dayname(date_day) AS day_of_week_name,
       dayofweek(date_day) IN (0, 6) AS is_weekend,
       CAST(month(date_day) AS INTEGER) AS month_num,
       monthname(date_day) AS month_name,
       CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(year(date_day) AS INTEGER) AS year,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start,
       CAST(year(date_day) AS VARCHAR) || '-Q' || CAST(quarter(date_day) AS VARCHAR) AS year_quarter
FROM days
