-- uses: session_rollup
SELECT traffic_source_type,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE is_repeat_session = 0)) * ((abs(count(*) FILTER (WHERE is_repeat_session = 0))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS new_session_pct
FROM session_rollup
GROUP BY traffic_source_type
