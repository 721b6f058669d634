SELECT count(*) AS total_sessions,
       count(utm_campaign) AS sessions_with_campaign,
       count(*) - count(utm_campaign) AS sessions_without_campaign,
       CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) - count(utm_campaign)) * ((abs(count(*) - count(utm_campaign))::HUGEINT * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS pct_no_campaign
FROM website_sessions
