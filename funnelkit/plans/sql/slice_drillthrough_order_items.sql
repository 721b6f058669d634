-- uses: session_rollup
SELECT i.order_item_id, i.order_id, i.product_id, i.is_primary_item,
       i.created_at AS order_item_created_at,
       i.price_usd AS item_revenue_usd,
       CAST(i.price_usd - i.cogs_usd AS DECIMAL(11,2)) AS item_profit_usd
FROM order_items i
WHERE i.order_id IN (SELECT order_id FROM web_orders WHERE website_session_id IN (
    SELECT website_session_id FROM session_rollup
    WHERE session_date BETWEEN DATE '2013-01-01' AND DATE '2013-12-31'
      AND device_type = 'mobile'
      AND traffic_source_type IN ('paid_gsearch', 'paid_bsearch')))
