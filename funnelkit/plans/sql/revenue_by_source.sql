-- uses: session_rollup
WITH sessions AS (
    SELECT traffic_source_type, count(*) AS total_sessions, sum(orders) AS orders
    FROM session_rollup GROUP BY 1
),
revenue AS (
    SELECT s.traffic_source_type, sum(o.price_usd) AS revenue_usd
    FROM (SELECT DISTINCT * FROM web_orders) o
    JOIN session_rollup s USING (website_session_id)
    GROUP BY 1
)
SELECT traffic_source_type,
       total_sessions,
       CAST(orders AS BIGINT) AS orders,
       CAST(coalesce(revenue_usd, 0) AS DECIMAL(20,2)) AS revenue_usd,
       CASE WHEN (total_sessions * 100) > 0 THEN CAST(sign(CAST(coalesce(revenue_usd, 0) * 100 AS HUGEINT)) * ((abs(CAST(coalesce(revenue_usd, 0) * 100 AS HUGEINT))::HUGEINT * 200 + (total_sessions * 100)) // (2 * (total_sessions * 100))) AS DOUBLE) / 100 END AS revenue_per_session
FROM sessions LEFT JOIN revenue USING (traffic_source_type)
