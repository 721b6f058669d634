WITH days AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM generate_series(DATE '2012-01-01', DATE '2016-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month_number,
       strftime(full_date, '%b') AS month_name,
       CAST(day(full_date) AS INTEGER) AS day_number,
       strftime(full_date, '%a') AS day_name,
       CAST(isodow(full_date) AS INTEGER) AS day_sort_order,
       isodow(full_date) >= 6 AS is_weekend
FROM days
