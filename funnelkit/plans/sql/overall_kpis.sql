-- uses: session_rollup
SELECT count(*) AS total_sessions,
       count(*) FILTER (WHERE is_repeat_session = 0) AS new_sessions,
       count(*) FILTER (WHERE is_repeat_session = 1) AS repeat_sessions,
       count(*) FILTER (WHERE device_type = 'mobile') AS mobile_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE traffic_source_type IN ('paid_gsearch', 'paid_bsearch'))) * ((abs(count(*) FILTER (WHERE traffic_source_type IN ('paid_gsearch', 'paid_bsearch')))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS paid_search_pct,
       count(DISTINCT user_id) AS total_users,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE is_repeat_session = 0)) * ((abs(count(*) FILTER (WHERE is_repeat_session = 0))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS new_session_pct,
       count(*) FILTER (WHERE pageviews >= 2) AS engaged_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE pageviews >= 2)) * ((abs(count(*) FILTER (WHERE pageviews >= 2))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS engagement_rate,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(duration_seconds)) * ((abs(sum(duration_seconds))::HUGEINT * 200 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS avg_time_per_session,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(pageviews)) * ((abs(sum(pageviews))::HUGEINT * 200 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS events_per_session,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(orders)) * ((abs(sum(orders))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS conversion_rate,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE pageviews = 1)) * ((abs(count(*) FILTER (WHERE pageviews = 1))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS bounce_rate,
       CASE WHEN (count(*) FILTER (WHERE device_type = 'desktop')) > 0 THEN CAST(sign(sum(orders) FILTER (WHERE device_type = 'desktop')) * ((abs(sum(orders) FILTER (WHERE device_type = 'desktop'))::HUGEINT * 20000 + (count(*) FILTER (WHERE device_type = 'desktop'))) // (2 * (count(*) FILTER (WHERE device_type = 'desktop')))) AS DOUBLE) / 100 END AS desktop_cvr,
       CASE WHEN (count(*) FILTER (WHERE device_type = 'mobile')) > 0 THEN CAST(sign(sum(orders) FILTER (WHERE device_type = 'mobile')) * ((abs(sum(orders) FILTER (WHERE device_type = 'mobile'))::HUGEINT * 20000 + (count(*) FILTER (WHERE device_type = 'mobile'))) // (2 * (count(*) FILTER (WHERE device_type = 'mobile')))) AS DOUBLE) / 100 END AS mobile_cvr
FROM session_rollup
