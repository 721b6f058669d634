-- uses: session_rollup
SELECT o.order_id, o.website_session_id,
       o.created_at AS order_created_at,
       o.price_usd AS order_revenue_usd,
       CAST(o.price_usd - o.cogs_usd AS DECIMAL(11,2)) AS order_profit_usd
FROM web_orders o
WHERE o.website_session_id IN (
    SELECT website_session_id FROM session_rollup
    WHERE session_date BETWEEN DATE '2013-01-01' AND DATE '2013-12-31'
      AND device_type = 'mobile'
      AND traffic_source_type IN ('paid_gsearch', 'paid_bsearch'))
