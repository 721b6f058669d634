SELECT 'ORDERS — null order_id' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM web_orders
UNION ALL
SELECT 'ORDER_ITEMS — null order_id' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'ORDER_ITEM_REFUNDS — null order_item_id' AS check_name, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count FROM order_item_refunds
UNION ALL
SELECT 'WEBSITE_SESSIONS — null session_id' AS check_name, count(*) FILTER (WHERE website_session_id IS NULL) AS null_count FROM website_sessions
UNION ALL
SELECT 'WEBSITE_PAGEVIEWS — null pageview_id' AS check_name, count(*) FILTER (WHERE website_pageview_id IS NULL) AS null_count FROM website_pageviews
