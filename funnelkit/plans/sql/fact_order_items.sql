SELECT order_item_id, order_id, product_id,
       CAST(year(created_at) * 10000 + month(created_at) * 100 + day(created_at) AS INTEGER) AS order_item_date_key,
       created_at AS order_item_created_at,
       is_primary_item,
       price_usd AS item_revenue_usd,
       cogs_usd AS item_cogs_usd,
       CAST(price_usd - cogs_usd AS DECIMAL(11,2)) AS item_profit_usd
FROM order_items
