SELECT table_name, row_count FROM (
    SELECT 'ORDERS' AS table_name, count(*) AS row_count FROM web_orders
    UNION ALL SELECT 'ORDER_ITEMS', count(*) FROM order_items
    UNION ALL SELECT 'ORDER_ITEM_REFUNDS', count(*) FROM order_item_refunds
    UNION ALL SELECT 'PRODUCTS', count(*) FROM products
    UNION ALL SELECT 'WEBSITE_SESSIONS', count(*) FROM website_sessions
    UNION ALL SELECT 'WEBSITE_PAGEVIEWS', count(*) FROM website_pageviews
)
ORDER BY table_name
