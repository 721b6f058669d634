-- uses: session_rollup
WITH dated AS (SELECT * FROM session_rollup WHERE session_date IS NOT NULL),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series((SELECT min(session_date) FROM dated), (SELECT max(session_date) FROM dated),
                         INTERVAL 1 DAY) AS t(d)
),
per_day AS (
    SELECT session_date AS day, count(*) AS total_sessions, sum(orders) AS orders,
           count(*) FILTER (WHERE pageviews = 1) AS bounced
    FROM dated GROUP BY 1
)
SELECT day,
       CAST(coalesce(total_sessions, 0) AS BIGINT) AS total_sessions,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CASE WHEN (total_sessions) > 0 THEN CAST(sign(orders) * ((abs(orders)::HUGEINT * 20000 + (total_sessions)) // (2 * (total_sessions))) AS DOUBLE) / 100 END AS conversion_rate,
       CASE WHEN (total_sessions) > 0 THEN CAST(sign(bounced) * ((abs(bounced)::HUGEINT * 20000 + (total_sessions)) // (2 * (total_sessions))) AS DOUBLE) / 100 END AS bounce_rate
FROM days LEFT JOIN per_day USING (day)
ORDER BY day
