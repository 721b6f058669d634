-- uses: session_rollup
WITH visits AS (
    SELECT traffic_source_type, session_date - lag(session_date) OVER (
               PARTITION BY user_id ORDER BY created_at, website_session_id) AS gap_days
    FROM session_rollup WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
gaps AS (SELECT traffic_source_type, gap_days, count(*) AS n FROM visits WHERE gap_days IS NOT NULL GROUP BY ALL),
sums AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY traffic_source_type) AS BIGINT) AS total,
           CAST(sum(n) OVER (PARTITION BY traffic_source_type ORDER BY gap_days) AS BIGINT) AS so_far
    FROM gaps
)
SELECT traffic_source_type, CAST(gap_days AS INT) AS gap_days, n AS returning_sessions,
       CAST((n * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_source,
       CAST((so_far * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS cumulative_pct
FROM sums
