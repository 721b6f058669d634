-- uses: session_rollup
SELECT traffic_source_type,
       CASE WHEN (count(*) FILTER (WHERE device_type = 'desktop')) > 0 THEN CAST(sign(sum(orders) FILTER (WHERE device_type = 'desktop')) * ((abs(sum(orders) FILTER (WHERE device_type = 'desktop'))::HUGEINT * 20000 + (count(*) FILTER (WHERE device_type = 'desktop'))) // (2 * (count(*) FILTER (WHERE device_type = 'desktop')))) AS DOUBLE) / 100 END AS desktop_cvr,
       CASE WHEN (count(*) FILTER (WHERE device_type = 'mobile')) > 0 THEN CAST(sign(sum(orders) FILTER (WHERE device_type = 'mobile')) * ((abs(sum(orders) FILTER (WHERE device_type = 'mobile'))::HUGEINT * 20000 + (count(*) FILTER (WHERE device_type = 'mobile'))) // (2 * (count(*) FILTER (WHERE device_type = 'mobile')))) AS DOUBLE) / 100 END AS mobile_cvr
FROM session_rollup
GROUP BY traffic_source_type
