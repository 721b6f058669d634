SELECT table_name, row_count FROM (
    SELECT 'DIM_DATE' AS table_name, CAST(1827 AS BIGINT) AS row_count
    UNION ALL SELECT 'DIM_PRODUCT', count(*) FROM products
    UNION ALL SELECT 'FACT_ORDERS', count(*) FROM web_orders
    UNION ALL SELECT 'FACT_ORDER_ITEMS', count(*) FROM order_items
    UNION ALL SELECT 'FACT_PAGEVIEWS', count(*) FROM website_pageviews
    UNION ALL SELECT 'FACT_REFUNDS', count(*) FROM order_item_refunds
    UNION ALL SELECT 'FACT_WEBSITE_SESSIONS', count(*) FROM website_sessions
)
ORDER BY table_name
