-- uses: session_rollup
WITH dated AS (SELECT * FROM session_rollup WHERE session_month IS NOT NULL),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series((SELECT min(session_month) FROM dated), (SELECT max(session_month) FROM dated),
                         INTERVAL 1 MONTH) AS t(m)
),
per_month AS (
    SELECT session_month AS month,
           sum(orders) AS total_orders,
           count(*) AS total_sessions,
           count(*) FILTER (WHERE pageviews = 1) AS bounced_sessions,
           coalesce(sum(orders) FILTER (WHERE device_type = 'desktop'), 0) AS desktop_orders,
           count(*) FILTER (WHERE device_type = 'desktop') AS desktop_sessions,
           coalesce(sum(orders) FILTER (WHERE device_type = 'mobile'), 0) AS mobile_orders,
           count(*) FILTER (WHERE device_type = 'mobile') AS mobile_sessions
    FROM dated GROUP BY 1
),
comps AS (
    SELECT months.month,
           CAST(coalesce(p.total_orders, 0) AS BIGINT) AS total_orders,
           CAST(coalesce(p.total_sessions, 0) AS BIGINT) AS total_sessions,
           CAST(coalesce(p.bounced_sessions, 0) AS BIGINT) AS bounced_sessions,
           CAST(coalesce(p.desktop_orders, 0) AS BIGINT) AS desktop_orders,
           CAST(coalesce(p.desktop_sessions, 0) AS BIGINT) AS desktop_sessions,
           CAST(coalesce(p.mobile_orders, 0) AS BIGINT) AS mobile_orders,
           CAST(coalesce(p.mobile_sessions, 0) AS BIGINT) AS mobile_sessions
    FROM months LEFT JOIN per_month p USING (month)
)
SELECT c.month,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.total_orders) * ((abs(c.total_orders)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS conversion_rate,
       CASE WHEN (py.total_sessions) > 0 THEN CAST(sign(py.total_orders) * ((abs(py.total_orders)::HUGEINT * 20000 + (py.total_sessions)) // (2 * (py.total_sessions))) AS DOUBLE) / 100 END AS conversion_rate_prior_year,
       CASE WHEN c.total_sessions > 0 AND py.total_sessions > 0 THEN CASE WHEN ((py.total_orders::HUGEINT * c.total_sessions)) > 0 THEN CAST(sign((c.total_orders::HUGEINT * py.total_sessions - py.total_orders::HUGEINT * c.total_sessions)) * ((abs((c.total_orders::HUGEINT * py.total_sessions - py.total_orders::HUGEINT * c.total_sessions))::HUGEINT * 20000 + ((py.total_orders::HUGEINT * c.total_sessions))) // (2 * ((py.total_orders::HUGEINT * c.total_sessions)))) AS DOUBLE) / 100 END END AS conversion_rate_yoy_pct,
       CASE WHEN c.total_sessions > 0 AND pm.total_sessions > 0 THEN CASE WHEN ((pm.total_orders::HUGEINT * c.total_sessions)) > 0 THEN CAST(sign((c.total_orders::HUGEINT * pm.total_sessions - pm.total_orders::HUGEINT * c.total_sessions)) * ((abs((c.total_orders::HUGEINT * pm.total_sessions - pm.total_orders::HUGEINT * c.total_sessions))::HUGEINT * 20000 + ((pm.total_orders::HUGEINT * c.total_sessions))) // (2 * ((pm.total_orders::HUGEINT * c.total_sessions)))) AS DOUBLE) / 100 END END AS conversion_rate_mom_pct,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.bounced_sessions) * ((abs(c.bounced_sessions)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS bounce_rate,
       CASE WHEN (py.total_sessions) > 0 THEN CAST(sign(py.bounced_sessions) * ((abs(py.bounced_sessions)::HUGEINT * 20000 + (py.total_sessions)) // (2 * (py.total_sessions))) AS DOUBLE) / 100 END AS bounce_rate_prior_year,
       CASE WHEN c.total_sessions > 0 AND py.total_sessions > 0 THEN CASE WHEN ((py.bounced_sessions::HUGEINT * c.total_sessions)) > 0 THEN CAST(sign((c.bounced_sessions::HUGEINT * py.total_sessions - py.bounced_sessions::HUGEINT * c.total_sessions)) * ((abs((c.bounced_sessions::HUGEINT * py.total_sessions - py.bounced_sessions::HUGEINT * c.total_sessions))::HUGEINT * 20000 + ((py.bounced_sessions::HUGEINT * c.total_sessions))) // (2 * ((py.bounced_sessions::HUGEINT * c.total_sessions)))) AS DOUBLE) / 100 END END AS bounce_rate_yoy_pct,
       CASE WHEN c.total_sessions > 0 AND pm.total_sessions > 0 THEN CASE WHEN ((pm.bounced_sessions::HUGEINT * c.total_sessions)) > 0 THEN CAST(sign((c.bounced_sessions::HUGEINT * pm.total_sessions - pm.bounced_sessions::HUGEINT * c.total_sessions)) * ((abs((c.bounced_sessions::HUGEINT * pm.total_sessions - pm.bounced_sessions::HUGEINT * c.total_sessions))::HUGEINT * 20000 + ((pm.bounced_sessions::HUGEINT * c.total_sessions))) // (2 * ((pm.bounced_sessions::HUGEINT * c.total_sessions)))) AS DOUBLE) / 100 END END AS bounce_rate_mom_pct,
       CASE WHEN (c.desktop_sessions) > 0 THEN CAST(sign(c.desktop_orders) * ((abs(c.desktop_orders)::HUGEINT * 20000 + (c.desktop_sessions)) // (2 * (c.desktop_sessions))) AS DOUBLE) / 100 END AS desktop_cvr,
       CASE WHEN (py.desktop_sessions) > 0 THEN CAST(sign(py.desktop_orders) * ((abs(py.desktop_orders)::HUGEINT * 20000 + (py.desktop_sessions)) // (2 * (py.desktop_sessions))) AS DOUBLE) / 100 END AS desktop_cvr_prior_year,
       CASE WHEN c.desktop_sessions > 0 AND py.desktop_sessions > 0 THEN CASE WHEN ((py.desktop_orders::HUGEINT * c.desktop_sessions)) > 0 THEN CAST(sign((c.desktop_orders::HUGEINT * py.desktop_sessions - py.desktop_orders::HUGEINT * c.desktop_sessions)) * ((abs((c.desktop_orders::HUGEINT * py.desktop_sessions - py.desktop_orders::HUGEINT * c.desktop_sessions))::HUGEINT * 20000 + ((py.desktop_orders::HUGEINT * c.desktop_sessions))) // (2 * ((py.desktop_orders::HUGEINT * c.desktop_sessions)))) AS DOUBLE) / 100 END END AS desktop_cvr_yoy_pct,
       CASE WHEN c.desktop_sessions > 0 AND pm.desktop_sessions > 0 THEN CASE WHEN ((pm.desktop_orders::HUGEINT * c.desktop_sessions)) > 0 THEN CAST(sign((c.desktop_orders::HUGEINT * pm.desktop_sessions - pm.desktop_orders::HUGEINT * c.desktop_sessions)) * ((abs((c.desktop_orders::HUGEINT * pm.desktop_sessions - pm.desktop_orders::HUGEINT * c.desktop_sessions))::HUGEINT * 20000 + ((pm.desktop_orders::HUGEINT * c.desktop_sessions))) // (2 * ((pm.desktop_orders::HUGEINT * c.desktop_sessions)))) AS DOUBLE) / 100 END END AS desktop_cvr_mom_pct,
       CASE WHEN (c.mobile_sessions) > 0 THEN CAST(sign(c.mobile_orders) * ((abs(c.mobile_orders)::HUGEINT * 20000 + (c.mobile_sessions)) // (2 * (c.mobile_sessions))) AS DOUBLE) / 100 END AS mobile_cvr,
       CASE WHEN (py.mobile_sessions) > 0 THEN CAST(sign(py.mobile_orders) * ((abs(py.mobile_orders)::HUGEINT * 20000 + (py.mobile_sessions)) // (2 * (py.mobile_sessions))) AS DOUBLE) / 100 END AS mobile_cvr_prior_year,
       CASE WHEN c.mobile_sessions > 0 AND py.mobile_sessions > 0 THEN CASE WHEN ((py.mobile_orders::HUGEINT * c.mobile_sessions)) > 0 THEN CAST(sign((c.mobile_orders::HUGEINT * py.mobile_sessions - py.mobile_orders::HUGEINT * c.mobile_sessions)) * ((abs((c.mobile_orders::HUGEINT * py.mobile_sessions - py.mobile_orders::HUGEINT * c.mobile_sessions))::HUGEINT * 20000 + ((py.mobile_orders::HUGEINT * c.mobile_sessions))) // (2 * ((py.mobile_orders::HUGEINT * c.mobile_sessions)))) AS DOUBLE) / 100 END END AS mobile_cvr_yoy_pct,
       CASE WHEN c.mobile_sessions > 0 AND pm.mobile_sessions > 0 THEN CASE WHEN ((pm.mobile_orders::HUGEINT * c.mobile_sessions)) > 0 THEN CAST(sign((c.mobile_orders::HUGEINT * pm.mobile_sessions - pm.mobile_orders::HUGEINT * c.mobile_sessions)) * ((abs((c.mobile_orders::HUGEINT * pm.mobile_sessions - pm.mobile_orders::HUGEINT * c.mobile_sessions))::HUGEINT * 20000 + ((pm.mobile_orders::HUGEINT * c.mobile_sessions))) // (2 * ((pm.mobile_orders::HUGEINT * c.mobile_sessions)))) AS DOUBLE) / 100 END END AS mobile_cvr_mom_pct
FROM comps c
LEFT JOIN comps py ON py.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
LEFT JOIN comps pm ON pm.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
ORDER BY c.month
