-- Session rows parsed from the lines of website_sessions.csv in an upload:
-- comma-separated without quoting, CR line ends, spaces around fields
-- dropped, null tokens turned into nulls.
WITH cleaned AS (
    SELECT list_transform(string_split(rtrim(line, chr(13)), ','),
                          lambda x: CASE WHEN trim(x) IN ('NULL', 'null', 'N/A', 'NaN', '') THEN NULL
                                    ELSE trim(x) END) AS f
    FROM raw_file_lines
    WHERE file_name = 'website_sessions.csv' AND line_number > 1
)
SELECT CAST(f[1] AS BIGINT) AS website_session_id,
       CAST(f[2] AS TIMESTAMP) AS created_at,
       CAST(f[3] AS BIGINT) AS user_id,
       CAST(f[4] AS BIGINT) AS is_repeat_session,
       f[5] AS utm_source,
       f[6] AS utm_campaign,
       f[7] AS utm_content,
       f[8] AS device_type,
       f[9] AS http_referer
FROM cleaned
