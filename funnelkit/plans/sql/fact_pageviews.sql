SELECT website_pageview_id, website_session_id,
       CAST(year(created_at) * 10000 + month(created_at) * 100 + day(created_at) AS INTEGER) AS pageview_date_key,
       created_at AS pageview_created_at,
       pageview_url,
       CASE WHEN pageview_url = '/home' THEN 'home'
            WHEN pageview_url LIKE '%lander%' THEN 'lander'
            WHEN pageview_url LIKE '%products%' THEN 'product'
            WHEN pageview_url LIKE '%cart%' THEN 'cart'
            WHEN pageview_url LIKE '%shipping%' THEN 'shipping'
            WHEN pageview_url LIKE '%billing%' THEN 'billing'
            WHEN pageview_url LIKE '%thank-you%' THEN 'thank_you'
            ELSE 'other' END AS page_type,
       CAST(row_number() OVER (
           PARTITION BY website_session_id
           ORDER BY created_at ASC NULLS LAST, website_pageview_id ASC NULLS FIRST,
                    pageview_url ASC NULLS LAST) AS INTEGER) AS page_order,
       CAST(row_number() OVER (
           PARTITION BY website_session_id
           ORDER BY created_at ASC NULLS LAST, website_pageview_id ASC NULLS FIRST,
                    pageview_url ASC NULLS LAST) = 1 AS INTEGER) AS is_first_pageview
FROM website_pageviews
