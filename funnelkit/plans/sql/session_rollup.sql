-- One row per session: attributes of its first row, pageview statistics over
-- distinct hits, and distinct orders.
WITH ranked_sessions AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY website_session_id
               ORDER BY created_at ASC NULLS LAST, user_id ASC NULLS LAST,
                        is_repeat_session ASC NULLS LAST, utm_source ASC NULLS LAST,
                        utm_campaign ASC NULLS LAST, utm_content ASC NULLS LAST,
                        device_type ASC NULLS LAST, http_referer ASC NULLS LAST) AS rn
    FROM website_sessions
    WHERE website_session_id IS NOT NULL
),
first_sessions AS (
    SELECT website_session_id, user_id, created_at,
           CAST(created_at AS DATE) AS session_date,
           CAST(date_trunc('month', created_at) AS DATE) AS session_month,
           CAST(hour(created_at) AS INTEGER) AS session_hour,
           is_repeat_session,
           lower(device_type) AS device_type,
           CASE WHEN utm_source = 'gsearch' AND utm_campaign IS NOT NULL THEN 'paid_gsearch'
                WHEN utm_source = 'bsearch' AND utm_campaign IS NOT NULL THEN 'paid_bsearch'
                WHEN utm_source = 'socialbook' THEN 'paid_social'
                WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
                WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct'
                ELSE 'other' END AS traffic_source_type
    FROM ranked_sessions
    WHERE rn = 1
),
hits AS (
    SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url
    FROM website_pageviews
    WHERE website_session_id IS NOT NULL
),
typed_hits AS (
    SELECT *,
           CASE WHEN pageview_url = '/home' THEN 'home'
                WHEN pageview_url LIKE '%lander%' THEN 'lander'
                WHEN pageview_url LIKE '%products%' THEN 'product'
                WHEN pageview_url LIKE '%cart%' THEN 'cart'
                WHEN pageview_url LIKE '%shipping%' THEN 'shipping'
                WHEN pageview_url LIKE '%billing%' THEN 'billing'
                WHEN pageview_url LIKE '%thank-you%' THEN 'thank_you'
                ELSE 'other' END AS page_type,
           row_number() OVER (
               PARTITION BY website_session_id
               ORDER BY created_at ASC NULLS LAST, website_pageview_id ASC NULLS FIRST,
                        pageview_url ASC NULLS LAST) AS page_order
    FROM hits
),
hit_stats AS (
    SELECT website_session_id,
           count(*) AS pageviews,
           coalesce((epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000, 0) AS duration_seconds,
           max(CASE WHEN page_order = 1 THEN pageview_url END) AS entry_url,
           bool_or(page_type = 'product') AS reached_product,
           bool_or(page_type = 'cart') AS reached_cart,
           bool_or(page_type = 'shipping') AS reached_shipping,
           bool_or(page_type = 'billing') AS reached_billing,
           bool_or(page_type = 'thank_you') AS reached_thank_you
    FROM typed_hits
    GROUP BY website_session_id
),
order_counts AS (
    SELECT website_session_id, count(DISTINCT order_id) AS orders
    FROM web_orders
    WHERE website_session_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY website_session_id
)
SELECT s.website_session_id, s.user_id, s.created_at, s.session_date, s.session_month,
       s.session_hour, s.is_repeat_session, s.device_type, s.traffic_source_type,
       CAST(coalesce(h.pageviews, 0) AS BIGINT) AS pageviews,
       CAST(coalesce(h.duration_seconds, 0) AS BIGINT) AS duration_seconds,
       h.entry_url,
       coalesce(h.reached_product, false) AS reached_product,
       coalesce(h.reached_cart, false) AS reached_cart,
       coalesce(h.reached_shipping, false) AS reached_shipping,
       coalesce(h.reached_billing, false) AS reached_billing,
       coalesce(h.reached_thank_you, false) AS reached_thank_you,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders
FROM first_sessions s
LEFT JOIN hit_stats h USING (website_session_id)
LEFT JOIN order_counts o USING (website_session_id)
