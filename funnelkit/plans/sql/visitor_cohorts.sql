-- uses: session_rollup
WITH visits AS (SELECT * FROM session_rollup WHERE user_id IS NOT NULL AND session_date IS NOT NULL),
firsts AS (SELECT user_id, min(session_month) AS cohort_month FROM visits GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_visitors FROM firsts GROUP BY 1),
months AS (
    SELECT cohort_month, cohort_visitors, CAST(unnest(generate_series(
               cohort_month, (SELECT max(session_month) FROM visits), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
),
active AS (
    SELECT cohort_month, session_month AS month, count(DISTINCT user_id) AS active_visitors,
           CAST(sum(orders) AS BIGINT) AS orders
    FROM visits JOIN firsts USING (user_id) GROUP BY 1, 2
),
paid AS (
    SELECT cohort_month, session_month AS month, sum(price_usd) AS revenue
    FROM (SELECT DISTINCT * FROM web_orders) o
    JOIN (SELECT website_session_id, user_id, session_month FROM visits) v USING (website_session_id)
    JOIN firsts f ON f.user_id = v.user_id GROUP BY 1, 2
),
filled AS (
    SELECT *, coalesce(revenue, 0) AS revenue_usd,
           CAST(sum(coalesce(revenue, 0) * 100) OVER (PARTITION BY cohort_month ORDER BY month) AS HUGEINT) AS cents
    FROM months LEFT JOIN active USING (cohort_month, month) LEFT JOIN paid USING (cohort_month, month)
)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_visitors,
       coalesce(active_visitors, 0) AS active_visitors,
       CASE WHEN cohort_visitors > 0 THEN CAST(sign(coalesce(active_visitors, 0)) * ((abs(coalesce(active_visitors, 0))::HUGEINT * 20000 + cohort_visitors) // (2 * cohort_visitors)) AS DOUBLE) / 100 END AS retention_pct,
       coalesce(orders, 0) AS orders, CAST(revenue_usd AS DECIMAL(20,2)) AS revenue_usd,
       CASE WHEN (cohort_visitors * 100) > 0 THEN CAST((cents::HUGEINT * 200 + (cohort_visitors * 100)) // (2 * (cohort_visitors * 100)) AS DOUBLE) / 100 END AS revenue_per_visitor
FROM filled
