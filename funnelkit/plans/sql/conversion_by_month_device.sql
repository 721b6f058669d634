-- uses: session_rollup
SELECT session_month AS month, device_type,
       count(*) AS total_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(orders)) * ((abs(sum(orders))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS conversion_rate
FROM session_rollup
WHERE session_date IS NOT NULL
GROUP BY 1, 2
