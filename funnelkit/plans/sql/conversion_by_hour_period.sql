-- uses: session_rollup
SELECT CASE WHEN session_hour BETWEEN 0 AND 5 THEN 'Night'
            WHEN session_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN session_hour BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN session_hour BETWEEN 18 AND 23 THEN 'Evening' END AS hour_period,
       CAST(CASE WHEN session_hour BETWEEN 0 AND 5 THEN 1
                 WHEN session_hour BETWEEN 6 AND 11 THEN 2
                 WHEN session_hour BETWEEN 12 AND 17 THEN 3
                 WHEN session_hour BETWEEN 18 AND 23 THEN 4 END AS INTEGER) AS period_sort_order,
       count(*) AS total_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(orders)) * ((abs(sum(orders))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS conversion_rate
FROM session_rollup
GROUP BY 1, 2
