-- uses: session_rollup
SELECT orders > 0 AS has_order,
       count(*) AS total_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(pageviews)) * ((abs(sum(pageviews))::HUGEINT * 200 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS events_per_session
FROM session_rollup
GROUP BY orders > 0
