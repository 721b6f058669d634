-- uses: session_rollup
WITH dated AS (SELECT * FROM session_rollup WHERE session_month IS NOT NULL),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series((SELECT min(session_month) FROM dated), (SELECT max(session_month) FROM dated),
                         INTERVAL 1 MONTH) AS t(m)
),
per_month AS (
    SELECT session_month AS month,
           count(*) AS total_sessions,
           count(*) FILTER (WHERE is_repeat_session = 0) AS new_sessions,
           count(*) FILTER (WHERE is_repeat_session = 1) AS repeat_sessions,
           count(*) FILTER (WHERE device_type = 'mobile') AS mobile_sessions,
           count(*) FILTER (WHERE traffic_source_type IN ('paid_gsearch', 'paid_bsearch')) AS paid_search_sessions,
           count(DISTINCT user_id) AS total_users,
           count(*) FILTER (WHERE pageviews >= 2) AS engaged_sessions,
           sum(duration_seconds) AS total_duration_seconds,
           sum(pageviews) AS total_pageviews,
           sum(orders) AS total_orders,
           count(*) FILTER (WHERE pageviews = 1) AS bounced_sessions,
           coalesce(sum(orders) FILTER (WHERE device_type = 'desktop'), 0) AS desktop_orders,
           count(*) FILTER (WHERE device_type = 'desktop') AS desktop_sessions,
           coalesce(sum(orders) FILTER (WHERE device_type = 'mobile'), 0) AS mobile_orders
    FROM dated GROUP BY 1
),
comps AS (
    SELECT months.month,
           CAST(coalesce(p.total_sessions, 0) AS BIGINT) AS total_sessions,
           CAST(coalesce(p.new_sessions, 0) AS BIGINT) AS new_sessions,
           CAST(coalesce(p.repeat_sessions, 0) AS BIGINT) AS repeat_sessions,
           CAST(coalesce(p.mobile_sessions, 0) AS BIGINT) AS mobile_sessions,
           CAST(coalesce(p.paid_search_sessions, 0) AS BIGINT) AS paid_search_sessions,
           CAST(coalesce(p.total_users, 0) AS BIGINT) AS total_users,
           CAST(coalesce(p.engaged_sessions, 0) AS BIGINT) AS engaged_sessions,
           CAST(coalesce(p.total_duration_seconds, 0) AS BIGINT) AS total_duration_seconds,
           CAST(coalesce(p.total_pageviews, 0) AS BIGINT) AS total_pageviews,
           CAST(coalesce(p.total_orders, 0) AS BIGINT) AS total_orders,
           CAST(coalesce(p.bounced_sessions, 0) AS BIGINT) AS bounced_sessions,
           CAST(coalesce(p.desktop_orders, 0) AS BIGINT) AS desktop_orders,
           CAST(coalesce(p.desktop_sessions, 0) AS BIGINT) AS desktop_sessions,
           CAST(coalesce(p.mobile_orders, 0) AS BIGINT) AS mobile_orders
    FROM months LEFT JOIN per_month p USING (month)
)
SELECT c.month,
       c.total_sessions AS total_sessions,
       c.new_sessions AS new_sessions,
       c.repeat_sessions AS repeat_sessions,
       c.mobile_sessions AS mobile_sessions,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.paid_search_sessions) * ((abs(c.paid_search_sessions)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS paid_search_pct,
       c.total_users AS total_users,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.new_sessions) * ((abs(c.new_sessions)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS new_session_pct,
       c.engaged_sessions AS engaged_sessions,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.engaged_sessions) * ((abs(c.engaged_sessions)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS engagement_rate,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.total_duration_seconds) * ((abs(c.total_duration_seconds)::HUGEINT * 200 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS avg_time_per_session,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.total_pageviews) * ((abs(c.total_pageviews)::HUGEINT * 200 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS events_per_session,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.total_orders) * ((abs(c.total_orders)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS conversion_rate,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.bounced_sessions) * ((abs(c.bounced_sessions)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS bounce_rate,
       CASE WHEN (c.desktop_sessions) > 0 THEN CAST(sign(c.desktop_orders) * ((abs(c.desktop_orders)::HUGEINT * 20000 + (c.desktop_sessions)) // (2 * (c.desktop_sessions))) AS DOUBLE) / 100 END AS desktop_cvr,
       CASE WHEN (c.mobile_sessions) > 0 THEN CAST(sign(c.mobile_orders) * ((abs(c.mobile_orders)::HUGEINT * 20000 + (c.mobile_sessions)) // (2 * (c.mobile_sessions))) AS DOUBLE) / 100 END AS mobile_cvr
FROM comps c
ORDER BY c.month
