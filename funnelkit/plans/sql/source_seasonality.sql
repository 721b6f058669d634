-- uses: session_rollup
SELECT traffic_source_type,
       CAST(month(session_date) AS INTEGER) AS month_number,
       count(*) AS total_sessions,
       CASE WHEN (sum(count(*)) OVER (PARTITION BY traffic_source_type)) > 0 THEN CAST(sign(count(*)) * ((abs(count(*))::HUGEINT * 20000 + (sum(count(*)) OVER (PARTITION BY traffic_source_type))) // (2 * (sum(count(*)) OVER (PARTITION BY traffic_source_type)))) AS DOUBLE) / 100 END AS pct_of_source
FROM session_rollup
WHERE session_date IS NOT NULL
GROUP BY 1, 2
