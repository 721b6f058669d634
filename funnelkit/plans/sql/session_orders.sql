-- uses: session_rollup
SELECT o.order_id, o.website_session_id, s.session_date, s.traffic_source_type,
       o.created_at AS order_created_at, o.price_usd AS order_revenue_usd
FROM web_orders o
JOIN session_rollup s USING (website_session_id)
