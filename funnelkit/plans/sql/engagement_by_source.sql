-- uses: session_rollup
SELECT traffic_source_type,
       count(*) AS total_sessions,
       count(*) FILTER (WHERE pageviews >= 2) AS engaged_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE pageviews >= 2)) * ((abs(count(*) FILTER (WHERE pageviews >= 2))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS engagement_rate,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(duration_seconds)) * ((abs(sum(duration_seconds))::HUGEINT * 200 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS avg_time_per_session,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(pageviews)) * ((abs(sum(pageviews))::HUGEINT * 200 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS events_per_session
FROM session_rollup
GROUP BY traffic_source_type
