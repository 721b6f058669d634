-- uses: traffic_kpis, sessions_by_device, sessions_by_month_source, sessions_by_month_type, sessions_by_source, engagement_by_source, new_session_pct_by_source, source_seasonality, funnel_kpis, funnel, conversion_by_month_device, conversion_bounce_by_source, conversion_by_entry_page, conversion_by_hour_period, funnel_by_source, weekday_performance, pageviews_by_outcome, conversion_source_device
-- Stored rows of each dashboard table: the rows each report query returns.
SELECT report_name, row_count FROM (
    SELECT 'TRAFFIC_KPIS' AS report_name, count(*) AS row_count FROM traffic_kpis
    UNION ALL SELECT 'SESSIONS_BY_DEVICE' AS report_name, count(*) AS row_count FROM sessions_by_device
    UNION ALL SELECT 'SESSIONS_BY_MONTH_SOURCE' AS report_name, count(*) AS row_count FROM sessions_by_month_source
    UNION ALL SELECT 'SESSIONS_BY_MONTH_TYPE' AS report_name, count(*) AS row_count FROM sessions_by_month_type
    UNION ALL SELECT 'SESSIONS_BY_SOURCE' AS report_name, count(*) AS row_count FROM sessions_by_source
    UNION ALL SELECT 'ENGAGEMENT_BY_SOURCE' AS report_name, count(*) AS row_count FROM engagement_by_source
    UNION ALL SELECT 'NEW_SESSION_PCT_BY_SOURCE' AS report_name, count(*) AS row_count FROM new_session_pct_by_source
    UNION ALL SELECT 'SOURCE_SEASONALITY' AS report_name, count(*) AS row_count FROM source_seasonality
    UNION ALL SELECT 'FUNNEL_KPIS' AS report_name, count(*) AS row_count FROM funnel_kpis
    UNION ALL SELECT 'FUNNEL' AS report_name, count(*) AS row_count FROM funnel
    UNION ALL SELECT 'CONVERSION_BY_MONTH_DEVICE' AS report_name, count(*) AS row_count FROM conversion_by_month_device
    UNION ALL SELECT 'CONVERSION_BOUNCE_BY_SOURCE' AS report_name, count(*) AS row_count FROM conversion_bounce_by_source
    UNION ALL SELECT 'CONVERSION_BY_ENTRY_PAGE' AS report_name, count(*) AS row_count FROM conversion_by_entry_page
    UNION ALL SELECT 'CONVERSION_BY_HOUR_PERIOD' AS report_name, count(*) AS row_count FROM conversion_by_hour_period
    UNION ALL SELECT 'FUNNEL_BY_SOURCE' AS report_name, count(*) AS row_count FROM funnel_by_source
    UNION ALL SELECT 'WEEKDAY_PERFORMANCE' AS report_name, count(*) AS row_count FROM weekday_performance
    UNION ALL SELECT 'PAGEVIEWS_BY_OUTCOME' AS report_name, count(*) AS row_count FROM pageviews_by_outcome
    UNION ALL SELECT 'CONVERSION_SOURCE_DEVICE' AS report_name, count(*) AS row_count FROM conversion_source_device
)
ORDER BY report_name
