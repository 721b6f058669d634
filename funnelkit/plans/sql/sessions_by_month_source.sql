-- uses: session_rollup
SELECT session_month AS month, traffic_source_type, count(*) AS total_sessions
FROM session_rollup
WHERE session_date IS NOT NULL
GROUP BY 1, 2
