-- Pageview rows parsed from the lines of website_pageviews.csv in an upload:
-- comma-separated, optional double quotes with "" as a quote, spaces around
-- unquoted fields dropped, null tokens turned into nulls.
WITH fields AS (
    SELECT regexp_extract_all(line || ',', '\s*("(?:[^"]|"")*"|[^,]*?)\s*,', 1) AS f
    FROM raw_file_lines
    WHERE file_name = 'website_pageviews.csv' AND line_number > 1
),
unquoted AS (
    SELECT list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM fields
),
cleaned AS (
    SELECT list_transform(f, lambda x: CASE WHEN x IN ('NULL', 'null', 'N/A', 'NaN', '') THEN NULL
                                       ELSE x END) AS f
    FROM unquoted
)
SELECT CAST(f[1] AS BIGINT) AS website_pageview_id,
       CAST(f[2] AS TIMESTAMP) AS created_at,
       CAST(f[3] AS BIGINT) AS website_session_id,
       f[4] AS pageview_url
FROM cleaned
