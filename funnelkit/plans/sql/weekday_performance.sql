-- uses: session_rollup
SELECT strftime(session_date, '%a') AS day_name,
       CAST(isodow(session_date) AS INTEGER) AS day_sort_order,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE is_repeat_session = 0)) * ((abs(count(*) FILTER (WHERE is_repeat_session = 0))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS new_session_pct,
       count(*) AS total_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(orders)) * ((abs(sum(orders))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS conversion_rate
FROM session_rollup
WHERE session_date IS NOT NULL
GROUP BY 1, 2
ORDER BY day_sort_order
