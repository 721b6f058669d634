SELECT 'ORDERS — duplicate order_id' AS check_name, count(*) AS duplicates FROM (SELECT order_id FROM web_orders GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'ORDER_ITEMS — duplicate order_item_id' AS check_name, count(*) AS duplicates FROM (SELECT order_item_id FROM order_items GROUP BY order_item_id HAVING count(*) > 1)
UNION ALL
SELECT 'WEBSITE_SESSIONS — duplicate session_id' AS check_name, count(*) AS duplicates FROM (SELECT website_session_id FROM website_sessions GROUP BY website_session_id HAVING count(*) > 1)
UNION ALL
SELECT 'WEBSITE_PAGEVIEWS — duplicate pageview_id' AS check_name, count(*) AS duplicates FROM (SELECT website_pageview_id FROM website_pageviews GROUP BY website_pageview_id HAVING count(*) > 1)
