-- uses: session_rollup
SELECT traffic_source_type,
       count(*) AS total_sessions,
       CAST(sum(orders) AS BIGINT) AS orders,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(orders)) * ((abs(sum(orders))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS conversion_rate,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE pageviews = 1)) * ((abs(count(*) FILTER (WHERE pageviews = 1))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS bounce_rate
FROM session_rollup
GROUP BY traffic_source_type
