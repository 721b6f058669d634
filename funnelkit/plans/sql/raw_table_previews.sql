SELECT 'ORDERS' AS table_name, row_number, column_name, value FROM (
        SELECT CAST(row_number() OVER (ORDER BY order_id ASC NULLS LAST, created_at ASC NULLS LAST, website_session_id ASC NULLS LAST, user_id ASC NULLS LAST, primary_product_id ASC NULLS LAST, items_purchased ASC NULLS LAST, price_usd ASC NULLS LAST, cogs_usd ASC NULLS LAST) AS INTEGER) AS row_number,
               CAST(order_id AS VARCHAR) AS order_id,
               strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
               CAST(website_session_id AS VARCHAR) AS website_session_id,
               CAST(user_id AS VARCHAR) AS user_id,
               CAST(primary_product_id AS VARCHAR) AS primary_product_id,
               CAST(items_purchased AS VARCHAR) AS items_purchased,
               CAST(price_usd AS VARCHAR) AS price_usd,
               CAST(cogs_usd AS VARCHAR) AS cogs_usd
        FROM web_orders QUALIFY row_number <= 5
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, created_at, website_session_id, user_id, primary_product_id, items_purchased, price_usd, cogs_usd))
UNION ALL
SELECT 'ORDER_ITEMS' AS table_name, row_number, column_name, value FROM (
        SELECT CAST(row_number() OVER (ORDER BY order_item_id ASC NULLS LAST, created_at ASC NULLS LAST, order_id ASC NULLS LAST, product_id ASC NULLS LAST, is_primary_item ASC NULLS LAST, price_usd ASC NULLS LAST, cogs_usd ASC NULLS LAST) AS INTEGER) AS row_number,
               CAST(order_item_id AS VARCHAR) AS order_item_id,
               strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
               CAST(order_id AS VARCHAR) AS order_id,
               CAST(product_id AS VARCHAR) AS product_id,
               CAST(is_primary_item AS VARCHAR) AS is_primary_item,
               CAST(price_usd AS VARCHAR) AS price_usd,
               CAST(cogs_usd AS VARCHAR) AS cogs_usd
        FROM order_items QUALIFY row_number <= 5
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_item_id, created_at, order_id, product_id, is_primary_item, price_usd, cogs_usd))
UNION ALL
SELECT 'ORDER_ITEM_REFUNDS' AS table_name, row_number, column_name, value FROM (
        SELECT CAST(row_number() OVER (ORDER BY order_item_refund_id ASC NULLS LAST, created_at ASC NULLS LAST, order_item_id ASC NULLS LAST, order_id ASC NULLS LAST, refund_amount_usd ASC NULLS LAST) AS INTEGER) AS row_number,
               CAST(order_item_refund_id AS VARCHAR) AS order_item_refund_id,
               strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
               CAST(order_item_id AS VARCHAR) AS order_item_id,
               CAST(order_id AS VARCHAR) AS order_id,
               CAST(refund_amount_usd AS VARCHAR) AS refund_amount_usd
        FROM order_item_refunds QUALIFY row_number <= 5
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_item_refund_id, created_at, order_item_id, order_id, refund_amount_usd))
UNION ALL
SELECT 'PRODUCTS' AS table_name, row_number, column_name, value FROM (
        SELECT CAST(row_number() OVER (ORDER BY product_id ASC NULLS LAST, created_at ASC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS row_number,
               CAST(product_id AS VARCHAR) AS product_id,
               strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
               CAST(product_name AS VARCHAR) AS product_name
        FROM products QUALIFY row_number <= 5
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_id, created_at, product_name))
UNION ALL
SELECT 'WEBSITE_PAGEVIEWS' AS table_name, row_number, column_name, value FROM (
        SELECT CAST(row_number() OVER (ORDER BY website_pageview_id ASC NULLS LAST, created_at ASC NULLS LAST, website_session_id ASC NULLS LAST, pageview_url ASC NULLS LAST) AS INTEGER) AS row_number,
               CAST(website_pageview_id AS VARCHAR) AS website_pageview_id,
               strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
               CAST(website_session_id AS VARCHAR) AS website_session_id,
               CAST(pageview_url AS VARCHAR) AS pageview_url
        FROM website_pageviews QUALIFY row_number <= 5
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (website_pageview_id, created_at, website_session_id, pageview_url))
