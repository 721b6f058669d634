WITH sessions AS (
    SELECT DISTINCT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL
),
matched AS (
    SELECT DISTINCT o.order_id
    FROM web_orders o JOIN sessions s USING (website_session_id)
    WHERE o.order_id IS NOT NULL
)
SELECT (SELECT count(*) FROM sessions) AS total_sessions,
       (SELECT count(*) FROM matched) AS total_orders,
       CASE WHEN ((SELECT count(*) FROM sessions)) > 0 THEN CAST(sign((SELECT count(*) FROM matched)) * ((abs((SELECT count(*) FROM matched))::HUGEINT * 20000 + ((SELECT count(*) FROM sessions))) // (2 * ((SELECT count(*) FROM sessions)))) AS DOUBLE) / 100 END AS conversion_rate_pct
