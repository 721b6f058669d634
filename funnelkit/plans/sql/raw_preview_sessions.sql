SELECT *
FROM website_sessions
ORDER BY website_session_id ASC NULLS LAST, created_at ASC NULLS LAST, user_id ASC NULLS LAST,
         is_repeat_session ASC NULLS LAST, utm_source ASC NULLS LAST, utm_campaign ASC NULLS LAST,
         utm_content ASC NULLS LAST, device_type ASC NULLS LAST, http_referer ASC NULLS LAST
LIMIT 5
