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
           count(DISTINCT user_id) AS total_users
    FROM dated GROUP BY 1
),
comps AS (
    SELECT months.month,
           CAST(coalesce(p.total_sessions, 0) AS BIGINT) AS total_sessions,
           CAST(coalesce(p.new_sessions, 0) AS BIGINT) AS new_sessions,
           CAST(coalesce(p.repeat_sessions, 0) AS BIGINT) AS repeat_sessions,
           CAST(coalesce(p.mobile_sessions, 0) AS BIGINT) AS mobile_sessions,
           CAST(coalesce(p.paid_search_sessions, 0) AS BIGINT) AS paid_search_sessions,
           CAST(coalesce(p.total_users, 0) AS BIGINT) AS total_users
    FROM months LEFT JOIN per_month p USING (month)
)
SELECT c.month,
       c.total_sessions AS total_sessions,
       py.total_sessions AS total_sessions_prior_year,
       CASE WHEN (py.total_sessions) > 0 THEN CAST(sign((c.total_sessions - py.total_sessions)) * ((abs((c.total_sessions - py.total_sessions))::HUGEINT * 20000 + (py.total_sessions)) // (2 * (py.total_sessions))) AS DOUBLE) / 100 END AS total_sessions_yoy_pct,
       CASE WHEN (pm.total_sessions) > 0 THEN CAST(sign((c.total_sessions - pm.total_sessions)) * ((abs((c.total_sessions - pm.total_sessions))::HUGEINT * 20000 + (pm.total_sessions)) // (2 * (pm.total_sessions))) AS DOUBLE) / 100 END AS total_sessions_mom_pct,
       c.new_sessions AS new_sessions,
       py.new_sessions AS new_sessions_prior_year,
       CASE WHEN (py.new_sessions) > 0 THEN CAST(sign((c.new_sessions - py.new_sessions)) * ((abs((c.new_sessions - py.new_sessions))::HUGEINT * 20000 + (py.new_sessions)) // (2 * (py.new_sessions))) AS DOUBLE) / 100 END AS new_sessions_yoy_pct,
       CASE WHEN (pm.new_sessions) > 0 THEN CAST(sign((c.new_sessions - pm.new_sessions)) * ((abs((c.new_sessions - pm.new_sessions))::HUGEINT * 20000 + (pm.new_sessions)) // (2 * (pm.new_sessions))) AS DOUBLE) / 100 END AS new_sessions_mom_pct,
       c.repeat_sessions AS repeat_sessions,
       py.repeat_sessions AS repeat_sessions_prior_year,
       CASE WHEN (py.repeat_sessions) > 0 THEN CAST(sign((c.repeat_sessions - py.repeat_sessions)) * ((abs((c.repeat_sessions - py.repeat_sessions))::HUGEINT * 20000 + (py.repeat_sessions)) // (2 * (py.repeat_sessions))) AS DOUBLE) / 100 END AS repeat_sessions_yoy_pct,
       CASE WHEN (pm.repeat_sessions) > 0 THEN CAST(sign((c.repeat_sessions - pm.repeat_sessions)) * ((abs((c.repeat_sessions - pm.repeat_sessions))::HUGEINT * 20000 + (pm.repeat_sessions)) // (2 * (pm.repeat_sessions))) AS DOUBLE) / 100 END AS repeat_sessions_mom_pct,
       c.mobile_sessions AS mobile_sessions,
       py.mobile_sessions AS mobile_sessions_prior_year,
       CASE WHEN (py.mobile_sessions) > 0 THEN CAST(sign((c.mobile_sessions - py.mobile_sessions)) * ((abs((c.mobile_sessions - py.mobile_sessions))::HUGEINT * 20000 + (py.mobile_sessions)) // (2 * (py.mobile_sessions))) AS DOUBLE) / 100 END AS mobile_sessions_yoy_pct,
       CASE WHEN (pm.mobile_sessions) > 0 THEN CAST(sign((c.mobile_sessions - pm.mobile_sessions)) * ((abs((c.mobile_sessions - pm.mobile_sessions))::HUGEINT * 20000 + (pm.mobile_sessions)) // (2 * (pm.mobile_sessions))) AS DOUBLE) / 100 END AS mobile_sessions_mom_pct,
       CASE WHEN (c.total_sessions) > 0 THEN CAST(sign(c.paid_search_sessions) * ((abs(c.paid_search_sessions)::HUGEINT * 20000 + (c.total_sessions)) // (2 * (c.total_sessions))) AS DOUBLE) / 100 END AS paid_search_pct,
       CASE WHEN (py.total_sessions) > 0 THEN CAST(sign(py.paid_search_sessions) * ((abs(py.paid_search_sessions)::HUGEINT * 20000 + (py.total_sessions)) // (2 * (py.total_sessions))) AS DOUBLE) / 100 END AS paid_search_pct_prior_year,
       CASE WHEN c.total_sessions > 0 AND py.total_sessions > 0 THEN CASE WHEN ((py.paid_search_sessions::HUGEINT * c.total_sessions)) > 0 THEN CAST(sign((c.paid_search_sessions::HUGEINT * py.total_sessions - py.paid_search_sessions::HUGEINT * c.total_sessions)) * ((abs((c.paid_search_sessions::HUGEINT * py.total_sessions - py.paid_search_sessions::HUGEINT * c.total_sessions))::HUGEINT * 20000 + ((py.paid_search_sessions::HUGEINT * c.total_sessions))) // (2 * ((py.paid_search_sessions::HUGEINT * c.total_sessions)))) AS DOUBLE) / 100 END END AS paid_search_pct_yoy_pct,
       CASE WHEN c.total_sessions > 0 AND pm.total_sessions > 0 THEN CASE WHEN ((pm.paid_search_sessions::HUGEINT * c.total_sessions)) > 0 THEN CAST(sign((c.paid_search_sessions::HUGEINT * pm.total_sessions - pm.paid_search_sessions::HUGEINT * c.total_sessions)) * ((abs((c.paid_search_sessions::HUGEINT * pm.total_sessions - pm.paid_search_sessions::HUGEINT * c.total_sessions))::HUGEINT * 20000 + ((pm.paid_search_sessions::HUGEINT * c.total_sessions))) // (2 * ((pm.paid_search_sessions::HUGEINT * c.total_sessions)))) AS DOUBLE) / 100 END END AS paid_search_pct_mom_pct,
       c.total_users AS total_users,
       py.total_users AS total_users_prior_year,
       CASE WHEN (py.total_users) > 0 THEN CAST(sign((c.total_users - py.total_users)) * ((abs((c.total_users - py.total_users))::HUGEINT * 20000 + (py.total_users)) // (2 * (py.total_users))) AS DOUBLE) / 100 END AS total_users_yoy_pct,
       CASE WHEN (pm.total_users) > 0 THEN CAST(sign((c.total_users - pm.total_users)) * ((abs((c.total_users - pm.total_users))::HUGEINT * 20000 + (pm.total_users)) // (2 * (pm.total_users))) AS DOUBLE) / 100 END AS total_users_mom_pct
FROM comps c
LEFT JOIN comps py ON py.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
LEFT JOIN comps pm ON pm.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
ORDER BY c.month
