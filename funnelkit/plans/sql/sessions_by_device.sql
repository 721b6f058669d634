-- uses: session_rollup
SELECT device_type, count(*) AS total_sessions,
       CASE WHEN (sum(count(*)) OVER ()) > 0 THEN CAST(sign(count(*)) * ((abs(count(*))::HUGEINT * 20000 + (sum(count(*)) OVER ())) // (2 * (sum(count(*)) OVER ()))) AS DOUBLE) / 100 END AS pct_of_total
FROM session_rollup
GROUP BY device_type
