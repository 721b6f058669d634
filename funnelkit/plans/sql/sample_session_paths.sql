WITH chosen AS (
    SELECT DISTINCT website_session_id FROM website_pageviews
    WHERE website_session_id IS NOT NULL
    ORDER BY website_session_id LIMIT 3
)
SELECT website_session_id, pageview_url,
       CAST(row_number() OVER w AS INTEGER) AS page_order,
       CAST(row_number() OVER w = 1 AS INTEGER) AS is_first_pageview
FROM website_pageviews
WHERE website_session_id IN (SELECT website_session_id FROM chosen)
WINDOW w AS (PARTITION BY website_session_id
             ORDER BY created_at ASC NULLS LAST, website_pageview_id ASC NULLS FIRST,
                      pageview_url ASC NULLS LAST)
ORDER BY website_session_id, page_order
