SELECT website_session_id, user_id,
       CAST(year(created_at) * 10000 + month(created_at) * 100 + day(created_at) AS INTEGER) AS session_date_key,
       created_at,
       CAST(created_at AS DATE) AS session_date,
       CAST(hour(created_at) AS INTEGER) AS session_hour,
       is_repeat_session,
       lower(device_type) AS device_type,
       utm_source, utm_campaign, utm_content, http_referer,
       CASE WHEN utm_source = 'gsearch' AND utm_campaign IS NOT NULL THEN 'paid_gsearch'
            WHEN utm_source = 'bsearch' AND utm_campaign IS NOT NULL THEN 'paid_bsearch'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
            WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct'
            ELSE 'other' END AS traffic_source_type
FROM website_sessions
