SELECT *, CASE WHEN pageview_url = '/home' THEN 'home'
                WHEN pageview_url LIKE '%lander%' THEN 'lander'
                WHEN pageview_url LIKE '%products%' THEN 'product'
                WHEN pageview_url LIKE '%cart%' THEN 'cart'
                WHEN pageview_url LIKE '%shipping%' THEN 'shipping'
                WHEN pageview_url LIKE '%billing%' THEN 'billing'
                WHEN pageview_url LIKE '%thank-you%' THEN 'thank_you'
                ELSE 'other' END AS page_type,
       row_number() OVER (PARTITION BY website_session_id
                          ORDER BY created_at ASC NULLS LAST, website_pageview_id ASC NULLS FIRST,
                                   pageview_url ASC NULLS FIRST) AS place
FROM (SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url
      FROM website_pageviews WHERE website_session_id IS NOT NULL)
