-- uses: session_rollup
SELECT traffic_source_type, count(*) AS total_sessions
FROM session_rollup
GROUP BY traffic_source_type
ORDER BY total_sessions DESC, traffic_source_type
