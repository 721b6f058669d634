-- uses: session_rollup
WITH landed AS (
    SELECT session_date AS day, orders, pageviews,
           CASE entry_url WHEN '/home' THEN 'Home' ELSE replace(entry_url, '/lander-', 'Lander ') END AS page
    FROM session_rollup
    WHERE session_date IS NOT NULL
      AND entry_url IN ('/home', '/lander-1', '/lander-2', '/lander-3', '/lander-4', '/lander-5')
),
shared AS (
    SELECT DISTINCT a.page AS page_a, b.page AS page_b, day FROM landed a JOIN landed b USING (day) WHERE a.page < b.page
),
days AS (SELECT page_a, page_b, count(*) AS shared_days, min(day) AS first_day, max(day) AS last_day FROM shared GROUP BY ALL),
sides AS (
    SELECT page_a, page_b, page, count(*) AS n, CAST(sum(orders) AS BIGINT) AS o, count(*) FILTER (WHERE pageviews = 1) AS b
    FROM shared JOIN landed USING (day) WHERE page IN (page_a, page_b) GROUP BY ALL
)
SELECT d.*, x.n AS sessions_a, y.n AS sessions_b,
       CAST((x.o * 20000 + x.n) // (2 * x.n) AS DOUBLE) / 100 AS conversion_rate_a,
       CAST((y.o * 20000 + y.n) // (2 * y.n) AS DOUBLE) / 100 AS conversion_rate_b,
       CAST((x.b * 20000 + x.n) // (2 * x.n) AS DOUBLE) / 100 AS bounce_rate_a,
       CAST((y.b * 20000 + y.n) // (2 * y.n) AS DOUBLE) / 100 AS bounce_rate_b
FROM days d
JOIN sides x ON x.page_a = d.page_a AND x.page_b = d.page_b AND x.page = d.page_a
JOIN sides y ON y.page_a = d.page_a AND y.page_b = d.page_b AND y.page = d.page_b
