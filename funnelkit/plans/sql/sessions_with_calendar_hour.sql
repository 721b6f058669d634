-- uses: session_rollup
SELECT website_session_id, session_date,
       CASE WHEN session_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-31'
            THEN CAST(year(session_date) * 10000 + month(session_date) * 100 + day(session_date) AS INTEGER) END AS date_key,
       CASE WHEN session_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-31'
            THEN strftime(session_date, '%a') END AS day_name,
       CASE WHEN session_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-31'
            THEN CAST(isodow(session_date) AS INTEGER) END AS day_sort_order,
       CASE WHEN session_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-31'
            THEN isodow(session_date) >= 6 END AS is_weekend,
       session_hour,
       CASE WHEN session_hour BETWEEN 0 AND 5 THEN 'Night'
            WHEN session_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN session_hour BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN session_hour BETWEEN 18 AND 23 THEN 'Evening' END AS hour_period
FROM session_rollup
