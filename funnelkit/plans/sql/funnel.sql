-- uses: session_rollup
WITH counts AS (
    SELECT count(*) AS s1,
           count(*) FILTER (WHERE reached_product) AS s2,
           count(*) FILTER (WHERE reached_cart) AS s3,
           count(*) FILTER (WHERE reached_shipping) AS s4,
           count(*) FILTER (WHERE reached_billing) AS s5,
           count(*) FILTER (WHERE reached_thank_you) AS s6
    FROM session_rollup
),
stages AS (
    SELECT 1 AS stage_order, 'Entry' AS stage_name, s1 AS stage_sessions, s1 AS entry, NULL AS previous FROM counts
    UNION ALL SELECT 2 AS stage_order, 'Product Page' AS stage_name, s2 AS stage_sessions, s1 AS entry, s1 AS previous FROM counts
    UNION ALL SELECT 3 AS stage_order, 'Cart' AS stage_name, s3 AS stage_sessions, s1 AS entry, s2 AS previous FROM counts
    UNION ALL SELECT 4 AS stage_order, 'Shipping' AS stage_name, s4 AS stage_sessions, s1 AS entry, s3 AS previous FROM counts
    UNION ALL SELECT 5 AS stage_order, 'Billing' AS stage_name, s5 AS stage_sessions, s1 AS entry, s4 AS previous FROM counts
    UNION ALL SELECT 6 AS stage_order, 'Converted' AS stage_name, s6 AS stage_sessions, s1 AS entry, s5 AS previous FROM counts
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage_name,
       CAST(stage_sessions AS BIGINT) AS stage_sessions,
       CASE WHEN (entry) > 0 THEN CAST(sign(stage_sessions) * ((abs(stage_sessions)::HUGEINT * 20000 + (entry)) // (2 * (entry))) AS DOUBLE) / 100 END AS pct_of_entry,
       CASE WHEN (previous) > 0 THEN CAST(sign(stage_sessions) * ((abs(stage_sessions)::HUGEINT * 20000 + (previous)) // (2 * (previous))) AS DOUBLE) / 100 END AS step_rate,
       CASE WHEN (previous) > 0 THEN CAST(sign(previous - stage_sessions) * ((abs(previous - stage_sessions)::HUGEINT * 20000 + (previous)) // (2 * (previous))) AS DOUBLE) / 100 END AS drop_off_rate
FROM stages
ORDER BY stage_order
