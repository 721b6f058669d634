SELECT CAST(h AS INTEGER) AS hour,
       CASE WHEN h <= 5 THEN 'Night' WHEN h <= 11 THEN 'Morning'
            WHEN h <= 17 THEN 'Afternoon' ELSE 'Evening' END AS hour_period,
       CAST(h // 6 + 1 AS INTEGER) AS period_sort_order
FROM range(24) AS t(h)
