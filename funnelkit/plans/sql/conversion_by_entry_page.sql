-- uses: session_rollup
SELECT CASE entry_url WHEN '/home' THEN 'Home'
                        WHEN '/lander-1' THEN 'Lander 1'
                        WHEN '/lander-2' THEN 'Lander 2'
                        WHEN '/lander-3' THEN 'Lander 3'
                        WHEN '/lander-4' THEN 'Lander 4'
                        WHEN '/lander-5' THEN 'Lander 5'
                        ELSE 'Other' END AS entry_label,
       count(*) AS total_sessions,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(orders)) * ((abs(sum(orders))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS conversion_rate,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE pageviews = 1)) * ((abs(count(*) FILTER (WHERE pageviews = 1))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS bounce_rate
FROM session_rollup
GROUP BY 1
