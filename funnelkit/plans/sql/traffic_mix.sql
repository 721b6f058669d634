WITH counts AS (
    SELECT CASE WHEN utm_source = 'gsearch' AND utm_campaign IS NOT NULL THEN 'paid_gsearch'
            WHEN utm_source = 'bsearch' AND utm_campaign IS NOT NULL THEN 'paid_bsearch'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
            WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct'
            ELSE 'other' END AS traffic_source_type, count(*) AS session_count
    FROM website_sessions
    GROUP BY 1
)
SELECT traffic_source_type, session_count,
       CASE WHEN (sum(session_count) OVER ()) > 0 THEN CAST(sign(session_count) * ((abs(session_count)::HUGEINT * 20000 + (sum(session_count) OVER ())) // (2 * (sum(session_count) OVER ()))) AS DOUBLE) / 100 END AS pct_of_total
FROM counts
ORDER BY session_count DESC, traffic_source_type
