-- uses: ordered_hits=_ordered_hits
WITH pairs AS (
    SELECT h.page_type, coalesce(n.page_type, 'exit') AS next_page_type, count(*) AS transitions
    FROM ordered_hits h
    LEFT JOIN ordered_hits n ON n.website_session_id = h.website_session_id AND n.place = h.place + 1
    GROUP BY ALL
),
totals AS (SELECT page_type, CAST(sum(transitions) AS BIGINT) AS n FROM pairs GROUP BY page_type)
SELECT page_type, next_page_type, transitions, CASE WHEN n > 0 THEN CAST(sign(transitions) * ((abs(transitions)::HUGEINT * 20000 + n) // (2 * n)) AS DOUBLE) / 100 END AS pct_of_page
FROM pairs JOIN totals USING (page_type)
