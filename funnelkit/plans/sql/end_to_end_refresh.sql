-- uses: website_sessions=_upload_website_sessions, website_pageviews=_upload_website_pageviews, web_orders=_upload_web_orders, session_rollup, traffic_kpis, sessions_by_device, sessions_by_month_source, sessions_by_month_type, sessions_by_source, engagement_by_source, new_session_pct_by_source, source_seasonality, funnel_kpis, funnel, conversion_by_month_device, conversion_bounce_by_source, conversion_by_entry_page, conversion_by_hour_period, funnel_by_source, weekday_performance, pageviews_by_outcome, conversion_source_device
-- Rows of every stored table after loading the upload held in raw_file_lines:
-- raw tables count data lines, each fact equals its raw table, the calendar
-- has 1,827 days, and reports are computed over the loaded tables.
WITH raw_counts AS (
    SELECT upper(replace(file_name, '.csv', '')) AS table_name,
           count(*) FILTER (WHERE line_number > 1) AS row_count
    FROM raw_file_lines
    GROUP BY 1
)
SELECT layer, table_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'raw' AS layer, table_name, row_count FROM raw_counts
    UNION ALL SELECT 'star', 'DIM_DATE', 1827
    UNION ALL SELECT 'star', 'DIM_PRODUCT', row_count FROM raw_counts WHERE table_name = 'PRODUCTS'
    UNION ALL SELECT 'star', 'FACT_ORDERS', row_count FROM raw_counts WHERE table_name = 'ORDERS'
    UNION ALL SELECT 'star', 'FACT_ORDER_ITEMS', row_count FROM raw_counts WHERE table_name = 'ORDER_ITEMS'
    UNION ALL SELECT 'star', 'FACT_PAGEVIEWS', row_count FROM raw_counts WHERE table_name = 'WEBSITE_PAGEVIEWS'
    UNION ALL SELECT 'star', 'FACT_REFUNDS', row_count FROM raw_counts WHERE table_name = 'ORDER_ITEM_REFUNDS'
    UNION ALL SELECT 'star', 'FACT_WEBSITE_SESSIONS', row_count FROM raw_counts WHERE table_name = 'WEBSITE_SESSIONS'
    UNION ALL SELECT 'report', 'TRAFFIC_KPIS', count(*) FROM traffic_kpis
    UNION ALL SELECT 'report', 'SESSIONS_BY_DEVICE', count(*) FROM sessions_by_device
    UNION ALL SELECT 'report', 'SESSIONS_BY_MONTH_SOURCE', count(*) FROM sessions_by_month_source
    UNION ALL SELECT 'report', 'SESSIONS_BY_MONTH_TYPE', count(*) FROM sessions_by_month_type
    UNION ALL SELECT 'report', 'SESSIONS_BY_SOURCE', count(*) FROM sessions_by_source
    UNION ALL SELECT 'report', 'ENGAGEMENT_BY_SOURCE', count(*) FROM engagement_by_source
    UNION ALL SELECT 'report', 'NEW_SESSION_PCT_BY_SOURCE', count(*) FROM new_session_pct_by_source
    UNION ALL SELECT 'report', 'SOURCE_SEASONALITY', count(*) FROM source_seasonality
    UNION ALL SELECT 'report', 'FUNNEL_KPIS', count(*) FROM funnel_kpis
    UNION ALL SELECT 'report', 'FUNNEL', count(*) FROM funnel
    UNION ALL SELECT 'report', 'CONVERSION_BY_MONTH_DEVICE', count(*) FROM conversion_by_month_device
    UNION ALL SELECT 'report', 'CONVERSION_BOUNCE_BY_SOURCE', count(*) FROM conversion_bounce_by_source
    UNION ALL SELECT 'report', 'CONVERSION_BY_ENTRY_PAGE', count(*) FROM conversion_by_entry_page
    UNION ALL SELECT 'report', 'CONVERSION_BY_HOUR_PERIOD', count(*) FROM conversion_by_hour_period
    UNION ALL SELECT 'report', 'FUNNEL_BY_SOURCE', count(*) FROM funnel_by_source
    UNION ALL SELECT 'report', 'WEEKDAY_PERFORMANCE', count(*) FROM weekday_performance
    UNION ALL SELECT 'report', 'PAGEVIEWS_BY_OUTCOME', count(*) FROM pageviews_by_outcome
    UNION ALL SELECT 'report', 'CONVERSION_SOURCE_DEVICE', count(*) FROM conversion_source_device
)
