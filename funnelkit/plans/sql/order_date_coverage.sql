SELECT min(created_at) AS earliest_date,
       max(created_at) AS latest_date,
       CAST((year(max(created_at)) - year(min(created_at))) * 12
            + month(max(created_at)) - month(min(created_at)) AS INTEGER) AS months_covered
FROM web_orders
