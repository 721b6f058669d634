-- uses: session_rollup, ordered_hits=_ordered_hits
-- Each stage looks for its first hit after the one that passed the stage before.
WITH hits AS (SELECT * FROM ordered_hits WHERE created_at IS NOT NULL),
p1 AS (SELECT website_session_id, min(place) AS place, min(created_at) AS passed FROM hits GROUP BY 1),
p2 AS (
    SELECT h.website_session_id, min(h.place) AS place, arg_min(h.created_at, h.place) AS passed,
           arg_min(epoch_us(h.created_at) - epoch_us(p.passed), h.place) AS took
    FROM hits h JOIN p1 p USING (website_session_id)
    WHERE h.page_type = 'product' AND h.place >= p.place GROUP BY 1
),
p3 AS (
    SELECT h.website_session_id, min(h.place) AS place, arg_min(h.created_at, h.place) AS passed,
           arg_min(epoch_us(h.created_at) - epoch_us(p.passed), h.place) AS took
    FROM hits h JOIN p2 p USING (website_session_id)
    WHERE h.page_type = 'cart' AND h.place > p.place GROUP BY 1
),
p4 AS (
    SELECT h.website_session_id, min(h.place) AS place, arg_min(h.created_at, h.place) AS passed,
           arg_min(epoch_us(h.created_at) - epoch_us(p.passed), h.place) AS took
    FROM hits h JOIN p3 p USING (website_session_id)
    WHERE h.page_type = 'shipping' AND h.place > p.place GROUP BY 1
),
p5 AS (
    SELECT h.website_session_id, min(h.place) AS place, arg_min(h.created_at, h.place) AS passed,
           arg_min(epoch_us(h.created_at) - epoch_us(p.passed), h.place) AS took
    FROM hits h JOIN p4 p USING (website_session_id)
    WHERE h.page_type = 'billing' AND h.place > p.place GROUP BY 1
),
p6 AS (
    SELECT h.website_session_id, min(h.place) AS place, arg_min(h.created_at, h.place) AS passed,
           arg_min(epoch_us(h.created_at) - epoch_us(p.passed), h.place) AS took
    FROM hits h JOIN p5 p USING (website_session_id)
    WHERE h.page_type = 'thank_you' AND h.place > p.place GROUP BY 1
),
stages AS (
    SELECT 1 AS stage_order, 'Entry' AS stage_name, count(*) AS n, NULL::HUGEINT AS took FROM session_rollup
    UNION ALL SELECT 2, 'Product Page', count(*), sum(took) FROM p2 SEMI JOIN session_rollup USING (website_session_id)
    UNION ALL SELECT 3, 'Cart', count(*), sum(took) FROM p3 SEMI JOIN session_rollup USING (website_session_id)
    UNION ALL SELECT 4, 'Shipping', count(*), sum(took) FROM p4 SEMI JOIN session_rollup USING (website_session_id)
    UNION ALL SELECT 5, 'Billing', count(*), sum(took) FROM p5 SEMI JOIN session_rollup USING (website_session_id)
    UNION ALL SELECT 6, 'Converted', count(*), sum(took) FROM p6 SEMI JOIN session_rollup USING (website_session_id)
),
steps AS (SELECT *, lag(n) OVER (ORDER BY stage_order) AS before FROM stages)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage_name, n AS stage_sessions,
       CASE WHEN before > 0 THEN CAST(sign(n) * ((abs(n)::HUGEINT * 20000 + before) // (2 * before)) AS DOUBLE) / 100 END AS step_rate,
       CASE WHEN (n * 1000000) > 0 THEN CAST((took::HUGEINT * 200 + (n * 1000000)) // (2 * (n * 1000000)) AS DOUBLE) / 100 END AS avg_step_seconds
FROM steps
