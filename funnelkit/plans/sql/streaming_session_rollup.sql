SELECT website_session_id,
       count(*) AS pageviews,
       min(created_at) AS first_seen,
       max(created_at) AS last_seen,
       coalesce(bool_or(pageview_url LIKE '%thank-you%'), false) AS reached_thank_you
FROM (SELECT DISTINCT * FROM website_pageviews WHERE website_session_id IS NOT NULL)
GROUP BY website_session_id
