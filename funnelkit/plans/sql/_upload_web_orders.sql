-- Order rows parsed from the lines of orders.csv in an upload (plain dialect).
WITH cleaned AS (
    SELECT list_transform(string_split(rtrim(line, chr(13)), ','),
                          lambda x: CASE WHEN trim(x) IN ('NULL', 'null', 'N/A', 'NaN', '') THEN NULL
                                    ELSE trim(x) END) AS f
    FROM raw_file_lines
    WHERE file_name = 'orders.csv' AND line_number > 1
)
SELECT CAST(f[1] AS BIGINT) AS order_id,
       CAST(f[2] AS TIMESTAMP) AS created_at,
       CAST(f[3] AS BIGINT) AS website_session_id,
       CAST(f[4] AS BIGINT) AS user_id,
       CAST(f[5] AS BIGINT) AS primary_product_id,
       CAST(f[6] AS BIGINT) AS items_purchased,
       CAST(f[7] AS DECIMAL(10,2)) AS price_usd,
       CAST(f[8] AS DECIMAL(10,2)) AS cogs_usd
FROM cleaned
