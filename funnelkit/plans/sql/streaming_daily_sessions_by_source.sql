SELECT CAST(created_at AS DATE) AS session_date,
       CASE WHEN utm_source = 'gsearch' AND utm_campaign IS NOT NULL THEN 'paid_gsearch'
            WHEN utm_source = 'bsearch' AND utm_campaign IS NOT NULL THEN 'paid_bsearch'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
            WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct'
            ELSE 'other' END AS traffic_source_type,
       count(DISTINCT website_session_id) AS sessions
FROM website_sessions
WHERE created_at IS NOT NULL AND website_session_id IS NOT NULL
GROUP BY 1, 2
