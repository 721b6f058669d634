-- uses: session_rollup
WITH ranked AS (
    SELECT user_id, traffic_source_type,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY created_at ASC NULLS LAST, website_session_id) AS rn
    FROM session_rollup
    WHERE user_id IS NOT NULL
),
firsts AS (SELECT user_id, traffic_source_type AS first_touch_source FROM ranked WHERE rn = 1),
users AS (SELECT first_touch_source, count(*) AS users FROM firsts GROUP BY 1),
credited AS (
    SELECT f.first_touch_source, count(DISTINCT o.order_id) AS orders, sum(o.price_usd) AS revenue_usd
    FROM (SELECT DISTINCT * FROM web_orders) o
    JOIN session_rollup s ON s.website_session_id = o.website_session_id AND s.user_id IS NOT NULL
    JOIN firsts f ON f.user_id = s.user_id
    GROUP BY 1
)
SELECT first_touch_source, users,
       coalesce(orders, 0) AS orders,
       CAST(coalesce(revenue_usd, 0) AS DECIMAL(20,2)) AS revenue_usd
FROM users LEFT JOIN credited USING (first_touch_source)
