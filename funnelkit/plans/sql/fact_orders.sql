SELECT order_id, website_session_id, user_id,
       CAST(year(created_at) * 10000 + month(created_at) * 100 + day(created_at) AS INTEGER) AS order_date_key,
       created_at AS order_created_at,
       primary_product_id, items_purchased,
       price_usd AS order_revenue_usd,
       cogs_usd AS order_cogs_usd,
       CAST(price_usd - cogs_usd AS DECIMAL(11,2)) AS order_profit_usd
FROM web_orders
