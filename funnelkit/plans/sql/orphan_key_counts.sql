SELECT 'PAGEVIEWS — unknown session' AS check_name, count(*) AS orphans FROM website_pageviews c
WHERE c.website_session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM website_sessions p WHERE p.website_session_id = c.website_session_id)
UNION ALL
SELECT 'ORDERS — unknown session' AS check_name, count(*) AS orphans FROM web_orders c
WHERE c.website_session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM website_sessions p WHERE p.website_session_id = c.website_session_id)
UNION ALL
SELECT 'ORDERS — unknown product' AS check_name, count(*) AS orphans FROM web_orders c
WHERE c.primary_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.primary_product_id)
UNION ALL
SELECT 'ORDER_ITEMS — unknown order' AS check_name, count(*) AS orphans FROM order_items c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'ORDER_ITEMS — unknown product' AS check_name, count(*) AS orphans FROM order_items c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'REFUNDS — unknown item' AS check_name, count(*) AS orphans FROM order_item_refunds c
WHERE c.order_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items p WHERE p.order_item_id = c.order_item_id)
