-- uses: session_rollup, fact_pageviews
SELECT website_pageview_id, website_session_id, pageview_created_at, pageview_url, page_type, page_order
FROM fact_pageviews
WHERE website_session_id IN (
    SELECT website_session_id FROM session_rollup
    WHERE session_date BETWEEN DATE '2013-01-01' AND DATE '2013-12-31'
      AND device_type = 'mobile'
      AND traffic_source_type IN ('paid_gsearch', 'paid_bsearch'))
