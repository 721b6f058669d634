-- uses: session_rollup
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at ASC NULLS LAST, website_session_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, website_session_id DESC) AS from_end
    FROM session_rollup WHERE user_id IS NOT NULL
),
seen AS (
    SELECT user_id, count(*) AS sessions, min(created_at) AS first_seen, max(created_at) AS last_seen,
           max(traffic_source_type) FILTER (WHERE place = 1) AS first_source,
           max(traffic_source_type) FILTER (WHERE from_end = 1) AS last_source
    FROM visits GROUP BY user_id
),
bought AS (
    SELECT v.user_id, o.order_id, o.created_at, o.price_usd
    FROM (SELECT DISTINCT * FROM web_orders) o JOIN visits v USING (website_session_id)
),
spent AS (
    SELECT user_id, count(DISTINCT order_id) AS orders, min(created_at) AS first_order_at, sum(price_usd) AS revenue
    FROM bought GROUP BY user_id
),
returned AS (
    SELECT user_id, sum(refund_amount_usd) AS refund
    FROM (SELECT DISTINCT * FROM order_item_refunds) r
    JOIN (SELECT DISTINCT user_id, order_id FROM bought) b USING (order_id) GROUP BY user_id
)
SELECT user_id, sessions, first_seen, last_seen, first_source, last_source, coalesce(orders, 0) AS orders, first_order_at,
       coalesce(revenue, 0) AS revenue_usd, coalesce(refund, 0) AS refund_usd,
       coalesce(revenue, 0) - coalesce(refund, 0) AS net_revenue_usd
FROM seen LEFT JOIN spent USING (user_id) LEFT JOIN returned USING (user_id)
