-- uses: session_rollup
SELECT website_session_id, session_date, device_type, traffic_source_type
FROM session_rollup
WHERE session_date BETWEEN DATE '2013-01-01' AND DATE '2013-12-31'
  AND device_type = 'mobile'
  AND traffic_source_type IN ('paid_gsearch', 'paid_bsearch')
