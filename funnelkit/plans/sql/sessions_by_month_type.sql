-- uses: session_rollup
SELECT session_month AS month,
       CASE is_repeat_session WHEN 0 THEN 'New Session' WHEN 1 THEN 'Repeat Session' END AS session_type,
       count(*) AS total_sessions
FROM session_rollup
WHERE session_date IS NOT NULL
GROUP BY 1, 2
