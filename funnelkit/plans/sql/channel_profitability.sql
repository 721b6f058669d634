-- uses: session_rollup
WITH visits AS (SELECT *, session_month AS month FROM session_rollup WHERE session_date IS NOT NULL),
counted AS (
    SELECT month, traffic_source_type, count(*) AS total_sessions, CAST(sum(orders) AS BIGINT) AS orders
    FROM visits GROUP BY ALL
),
earned AS (
    SELECT month, traffic_source_type, sum(price_usd) AS revenue, sum(price_usd - cogs_usd) AS profit
    FROM (SELECT DISTINCT * FROM web_orders) JOIN (SELECT website_session_id, month, traffic_source_type FROM visits)
         USING (website_session_id) GROUP BY ALL
),
spent AS (
    SELECT CAST(date_trunc('month', spend_date) AS DATE) AS month,
           CASE WHEN utm_source IN ('gsearch', 'bsearch') AND utm_campaign IS NOT NULL THEN 'paid_' || utm_source
                WHEN utm_source = 'socialbook' THEN 'paid_social' ELSE 'other' END AS traffic_source_type,
           sum(cost_usd) AS cost
    FROM (SELECT DISTINCT * FROM ad_spend) WHERE spend_date IS NOT NULL GROUP BY ALL
),
joined AS (
    SELECT month, traffic_source_type, coalesce(total_sessions, 0) AS s, coalesce(orders, 0) AS o,
           coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit, coalesce(cost, 0) AS cost,
           CAST(coalesce(cost, 0) * 100 AS HUGEINT) AS cents
    FROM counted FULL JOIN spent USING (month, traffic_source_type) LEFT JOIN earned USING (month, traffic_source_type)
)
SELECT month, traffic_source_type, s AS total_sessions, o AS orders, revenue AS revenue_usd, profit AS profit_usd,
       cost AS ad_cost_usd, profit - cost AS profit_after_ads_usd,
       CASE WHEN (s * 100) > 0 THEN CAST((cents::HUGEINT * 200 + (s * 100)) // (2 * (s * 100)) AS DOUBLE) / 100 END AS cost_per_session, CASE WHEN (o * 100) > 0 THEN CAST((cents::HUGEINT * 200 + (o * 100)) // (2 * (o * 100)) AS DOUBLE) / 100 END AS cost_per_order
FROM joined
