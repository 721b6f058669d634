-- uses: website_pageviews=_upload_website_pageviews
-- Every data line of the uploaded pageview file, typed as the batch load types it.
SELECT website_pageview_id, created_at, website_session_id, pageview_url
FROM website_pageviews
