-- uses: session_rollup
SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start,
       CAST(isoyear(session_date) AS INT) AS iso_year, CAST(week(session_date) AS INT) AS iso_week,
       traffic_source_type, lower(device_type) AS device_type, count(*) AS total_sessions
FROM session_rollup WHERE session_date IS NOT NULL
GROUP BY ALL
