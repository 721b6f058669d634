WITH checked_products AS (
    SELECT *, CASE
           WHEN product_id IS NULL THEN 'null_key'
           WHEN copy > 1 THEN 'repeated'
           WHEN variant > 1 THEN 'conflicting'
           ELSE 'clean' END AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, created_at, product_name) AS copy,
               dense_rank() OVER (PARTITION BY product_id, product_id IS NULL
                                  ORDER BY product_id NULLS LAST, created_at NULLS LAST, product_name NULLS LAST) AS variant
        FROM products
    ) c
),
checked_website_sessions AS (
    SELECT *, CASE
           WHEN website_session_id IS NULL THEN 'null_key'
           WHEN copy > 1 THEN 'repeated'
           WHEN variant > 1 THEN 'conflicting'
           ELSE 'clean' END AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY website_session_id, created_at, user_id, is_repeat_session, utm_source, utm_campaign, utm_content, device_type, http_referer) AS copy,
               dense_rank() OVER (PARTITION BY website_session_id, website_session_id IS NULL
                                  ORDER BY website_session_id NULLS LAST, created_at NULLS LAST, user_id NULLS LAST, is_repeat_session NULLS LAST, utm_source NULLS LAST, utm_campaign NULLS LAST, utm_content NULLS LAST, device_type NULLS LAST, http_referer NULLS LAST) AS variant
        FROM website_sessions
    ) c
),
checked_website_pageviews AS (
    SELECT *, CASE
           WHEN website_pageview_id IS NULL THEN 'null_key'
           WHEN copy > 1 THEN 'repeated'
           WHEN variant > 1 THEN 'conflicting'
           WHEN website_session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checked_website_sessions p WHERE p.status = 'clean' AND p.website_session_id = c.website_session_id) THEN 'orphan'
           ELSE 'clean' END AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY website_pageview_id, created_at, website_session_id, pageview_url) AS copy,
               dense_rank() OVER (PARTITION BY website_pageview_id, website_pageview_id IS NULL
                                  ORDER BY website_pageview_id NULLS LAST, created_at NULLS LAST, website_session_id NULLS LAST, pageview_url NULLS LAST) AS variant
        FROM website_pageviews
    ) c
),
checked_web_orders AS (
    SELECT *, CASE
           WHEN order_id IS NULL THEN 'null_key'
           WHEN copy > 1 THEN 'repeated'
           WHEN variant > 1 THEN 'conflicting'
           WHEN website_session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checked_website_sessions p WHERE p.status = 'clean' AND p.website_session_id = c.website_session_id) THEN 'orphan'
           WHEN primary_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checked_products p WHERE p.status = 'clean' AND p.product_id = c.primary_product_id) THEN 'orphan'
           ELSE 'clean' END AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, created_at, website_session_id, user_id, primary_product_id, items_purchased, price_usd, cogs_usd) AS copy,
               dense_rank() OVER (PARTITION BY order_id, order_id IS NULL
                                  ORDER BY order_id NULLS LAST, created_at NULLS LAST, website_session_id NULLS LAST, user_id NULLS LAST, primary_product_id NULLS LAST, items_purchased NULLS LAST, price_usd NULLS LAST, cogs_usd NULLS LAST) AS variant
        FROM web_orders
    ) c
),
checked_order_items AS (
    SELECT *, CASE
           WHEN order_item_id IS NULL OR order_id IS NULL THEN 'null_key'
           WHEN copy > 1 THEN 'repeated'
           WHEN variant > 1 THEN 'conflicting'
           WHEN order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checked_web_orders p WHERE p.status = 'clean' AND p.order_id = c.order_id) THEN 'orphan'
           WHEN product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checked_products p WHERE p.status = 'clean' AND p.product_id = c.product_id) THEN 'orphan'
           ELSE 'clean' END AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id, created_at, order_id, product_id, is_primary_item, price_usd, cogs_usd) AS copy,
               dense_rank() OVER (PARTITION BY order_item_id, order_item_id IS NULL OR order_id IS NULL
                                  ORDER BY order_item_id NULLS LAST, created_at NULLS LAST, order_id NULLS LAST, product_id NULLS LAST, is_primary_item NULLS LAST, price_usd NULLS LAST, cogs_usd NULLS LAST) AS variant
        FROM order_items
    ) c
),
checked_order_item_refunds AS (
    SELECT *, CASE
           WHEN order_item_refund_id IS NULL OR order_item_id IS NULL THEN 'null_key'
           WHEN copy > 1 THEN 'repeated'
           WHEN variant > 1 THEN 'conflicting'
           WHEN order_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checked_order_items p WHERE p.status = 'clean' AND p.order_item_id = c.order_item_id) THEN 'orphan'
           ELSE 'clean' END AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_refund_id, created_at, order_item_id, order_id, refund_amount_usd) AS copy,
               dense_rank() OVER (PARTITION BY order_item_refund_id, order_item_refund_id IS NULL OR order_item_id IS NULL
                                  ORDER BY order_item_refund_id NULLS LAST, created_at NULLS LAST, order_item_id NULLS LAST, order_id NULLS LAST, refund_amount_usd NULLS LAST) AS variant
        FROM order_item_refunds
    ) c
)
SELECT 'PRODUCTS' AS table_name, status, count(*) AS row_count FROM checked_products GROUP BY status
UNION ALL
SELECT 'WEBSITE_SESSIONS' AS table_name, status, count(*) AS row_count FROM checked_website_sessions GROUP BY status
UNION ALL
SELECT 'WEBSITE_PAGEVIEWS' AS table_name, status, count(*) AS row_count FROM checked_website_pageviews GROUP BY status
UNION ALL
SELECT 'ORDERS' AS table_name, status, count(*) AS row_count FROM checked_web_orders GROUP BY status
UNION ALL
SELECT 'ORDER_ITEMS' AS table_name, status, count(*) AS row_count FROM checked_order_items GROUP BY status
UNION ALL
SELECT 'ORDER_ITEM_REFUNDS' AS table_name, status, count(*) AS row_count FROM checked_order_item_refunds GROUP BY status
