WITH names AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY 1),
lines AS (SELECT * FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
firsts AS (SELECT DISTINCT order_id, product_id FROM lines WHERE is_primary_item = 1),
totals AS (SELECT product_id, count(*) AS n FROM firsts GROUP BY 1),
pairs AS (
    SELECT f.product_id AS a, l.product_id AS b, count(DISTINCT f.order_id) AS n
    FROM firsts f JOIN lines l ON l.order_id = f.order_id AND l.product_id <> f.product_id
    GROUP BY 1, 2
)
SELECT a AS primary_product_id, p.product_name AS primary_product_name,
       b AS other_product_id, o.product_name AS other_product_name,
       t.n AS primary_orders, pairs.n AS orders_with_other,
       CAST((pairs.n * 20000 + t.n) // (2 * t.n) AS DOUBLE) / 100 AS share_pct
FROM pairs JOIN totals t ON t.product_id = a
LEFT JOIN names p ON p.product_id = a
LEFT JOIN names o ON o.product_id = b
