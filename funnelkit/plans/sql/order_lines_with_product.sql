WITH products_once AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY 1)
SELECT i.order_item_id, i.order_id, i.product_id, p.product_name, i.is_primary_item,
       i.price_usd AS item_revenue_usd, i.cogs_usd AS item_cogs_usd,
       CAST(i.price_usd - i.cogs_usd AS DECIMAL(11,2)) AS item_profit_usd
FROM order_items i
LEFT JOIN products_once p ON p.product_id = i.product_id
WHERE i.order_id IN (SELECT order_id FROM web_orders)
